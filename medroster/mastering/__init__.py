"""Mastering rules that turn source records into canonical providers, sites and links."""
