-- uses: ingest_encounters
-- The good encounter lines in the shape of the bronze table.
SELECT *, struct_pack(line1, line2, city, state, postal_code) AS encounter_location_address,
       NULL::TIMESTAMP AS ingest_ts
FROM ingest_encounters
