-- uses: records
SELECT npi AS provider_npi, registry_ts, ingest_ts AS encounter_ingest_ts,
       patient_id AS internal_patient_id, encounter_ts, practice_site_id
FROM records
JOIN (SELECT DISTINCT npi, ingest_ts AS registry_ts FROM records WHERE from_registry AND is_valid)
    USING (npi)
WHERE NOT from_registry AND ingest_ts < registry_ts AND registry_ts <= ingest_ts + INTERVAL 336 HOURS
