-- uses: records
SELECT DISTINCT provider_name, name_key FROM records WHERE provider_name IS NOT NULL
