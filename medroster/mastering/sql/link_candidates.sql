-- uses: records
SELECT npi AS provider_npi, practice_site_id FROM records WHERE NOT from_registry AND npi IS NOT NULL
