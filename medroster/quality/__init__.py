"""Data quality checks, profiling and audits for the feeds and the mastered tables."""
