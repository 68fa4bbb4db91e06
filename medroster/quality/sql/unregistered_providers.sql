-- uses: records
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY npi, provider_name) AS name_count
    FROM records ANTI JOIN registry USING (npi)
    WHERE NOT from_registry AND is_valid
)
SELECT npi AS provider_npi,
       first(provider_name ORDER BY name_count DESC, provider_name)
           FILTER (provider_name IS NOT NULL) AS common_name,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT practice_site_id) FILTER (has_address) AS site_count,
       max(encounter_ts) AS last_encounter_ts
FROM visits
GROUP BY npi
