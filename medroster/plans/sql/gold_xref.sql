-- uses: silver_xref
SELECT * RENAME (last_seen_source AS source_system) FROM silver_xref
