-- uses: records
SELECT patient_id AS internal_patient_id, npi AS treating_provider_npi, practice_site_id,
       encounter_ts, min(ingest_ts) AS first_ingest_ts
FROM records
WHERE NOT from_registry
GROUP BY ALL
