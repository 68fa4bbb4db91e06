"""Batch jobs that write tables: loads, builds, releases, exports and incremental merges."""
