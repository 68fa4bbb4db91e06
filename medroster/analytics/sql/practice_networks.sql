-- uses: usable_encounters
WITH RECURSIVE links AS (
    SELECT provider_npi, practice_site_id
    FROM usable_encounters
    GROUP BY ALL
    HAVING count(DISTINCT patient_id) >= 5
),
reached(provider_npi, root) AS (
    SELECT provider_npi, provider_npi FROM links
    UNION
    SELECT colleague.provider_npi, root
    FROM reached
    JOIN links USING (provider_npi)
    JOIN links colleague USING (practice_site_id)
    WHERE root < colleague.provider_npi
)
SELECT *, count(DISTINCT provider_npi) OVER (PARTITION BY network_id) AS provider_count,
       count(DISTINCT practice_site_id) OVER (PARTITION BY network_id) AS site_count
FROM links
JOIN (SELECT provider_npi, min(root) AS network_id FROM reached GROUP BY ALL) USING (provider_npi)
