-- uses: records
-- The encounters with the provider that they are linked to, and by which method.
WITH candidates AS (
    SELECT practice_site_id, name_key, count(DISTINCT npi) AS candidate_count, min(npi) AS candidate
    FROM records
    WHERE from_registry AND is_valid AND has_address
    GROUP BY ALL
)
SELECT *,
       CASE WHEN is_valid THEN npi WHEN candidate_count = 1 THEN candidate END AS provider_npi,
       CASE WHEN is_valid THEN 'npi' WHEN candidate_count = 1 THEN 'address' ELSE 'none' END
           AS link_method
FROM records LEFT JOIN candidates USING (practice_site_id, name_key)
WHERE NOT from_registry
