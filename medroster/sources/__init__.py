"""Feeds, file formats and table storage."""
