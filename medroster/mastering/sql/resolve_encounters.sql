-- uses: resolved_records
SELECT patient_id AS internal_patient_id, encounter_ts, npi AS treating_provider_npi, provider_npi,
       practice_site_id, link_method, date_trunc('month', encounter_ts)::DATE AS encounter_month
FROM resolved_records
