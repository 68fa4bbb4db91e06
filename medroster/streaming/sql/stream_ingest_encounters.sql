-- uses: ingest_encounters
SELECT * FROM ingest_encounters
