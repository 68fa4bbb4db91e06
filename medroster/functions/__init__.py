"""Native column expressions for addresses, names, NPIs, dates and aggregates.

Building a large expression takes hundreds of JVM calls. Columns are immutable, so expressions
shared by many jobs are built once and cached.
"""
