-- uses: records
SELECT npi AS provider_npi, practice_site_id, count(*) AS encounter_count,
       min(encounter_ts) AS first_encounter_ts, max(encounter_ts) AS last_encounter_ts,
       date_trunc('quarter', min(ingest_ts))::DATE AS first_batch,
       date_trunc('quarter', max(ingest_ts))::DATE AS last_batch
FROM records
WHERE NOT from_registry AND npi IS NOT NULL
GROUP BY npi, practice_site_id
