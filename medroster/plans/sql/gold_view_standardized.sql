-- uses: standard_records, silver_providers, specialty_fallback
WITH candidates AS (
    SELECT std_site_id, name_key, min(npi) AS candidate
    FROM standard_records
    WHERE from_registry AND is_valid AND has_std_address
    GROUP BY ALL
    HAVING count(DISTINCT npi) = 1
),
links AS (
    SELECT if(is_valid, npi, candidate) AS provider_npi, std_site_id,
           max(if(is_valid, 'npi', 'address')) AS link_method
    FROM standard_records LEFT JOIN candidates USING (std_site_id, name_key)
    WHERE NOT from_registry AND (is_valid OR candidate IS NOT NULL)
    GROUP BY ALL
),
sites AS (
    SELECT std_site_id,
           min(if(from_registry, '1', '2') || site_name)[2:] AS canonical_practice_name,
           min(if(from_registry, '1', '2') || COLUMNS('^std_(line.|city|state|postal)$'))[2:]
               AS "practice_\1"
    FROM standard_records
    GROUP BY std_site_id
)
SELECT provider_npi, canonical_provider_name, specialty_fallback.primary_specialty,
       std_site_id AS practice_site_id, sites.* EXCLUDE (std_site_id), link_method
FROM links
JOIN silver_providers USING (provider_npi)
JOIN specialty_fallback USING (provider_npi)
JOIN sites USING (std_site_id)
