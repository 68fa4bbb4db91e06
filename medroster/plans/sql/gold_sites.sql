-- uses: silver_sites
SELECT * RENAME (last_seen_source AS source_system) FROM silver_sites
