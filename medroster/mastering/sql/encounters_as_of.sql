-- uses: records, scd2_providers
SELECT patient_id AS internal_patient_id, npi AS treating_provider_npi, encounter_ts,
       canonical_provider_name, primary_specialty, record_start_ts
FROM (SELECT * FROM records WHERE NOT from_registry)
LEFT JOIN scd2_providers
    ON npi = provider_npi AND record_start_ts <= encounter_ts
    AND encounter_ts < coalesce(record_end_ts, 'infinity')
