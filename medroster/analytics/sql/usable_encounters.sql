-- uses: records
SELECT npi AS provider_npi, practice_site_id, patient_id, encounter_ts, check_digit_ok
FROM records
WHERE NOT from_registry AND is_valid AND has_address
