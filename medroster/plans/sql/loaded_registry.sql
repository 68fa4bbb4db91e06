-- uses: ingest_registry
-- The good registry lines in the shape of the bronze table.
SELECT *, struct_pack(line1, line2, city, state, postal_code) AS practice_address,
       NULL::TIMESTAMP AS ingest_ts
FROM ingest_registry
