-- uses: records
WITH sightings AS (
    SELECT 'provider' AS entity_type, npi AS entity, from_registry FROM records WHERE is_valid
    UNION ALL
    SELECT 'site', practice_site_id, from_registry FROM records WHERE has_address
    UNION ALL
    SELECT 'pair', npi || practice_site_id, from_registry FROM records WHERE is_valid AND has_address
),
entities AS (
    SELECT entity_type, entity, count(*) FILTER (from_registry) AS listed,
           count(*) FILTER (NOT from_registry) AS seen,
           CASE WHEN seen = 0 THEN 'registry_only' WHEN listed = 0 THEN 'encounters_only'
                ELSE 'both' END AS presence
    FROM sightings
    GROUP BY entity_type, entity
),
cells AS (
    SELECT entity_type, unnest(['registry_only', 'encounters_only', 'both']) AS presence
    FROM (SELECT unnest(['provider', 'site', 'pair']) AS entity_type)
)
SELECT entity_type, presence, count(entity) AS entity_count,
       coalesce(sum(listed), 0)::BIGINT AS registry_rows,
       coalesce(sum(seen), 0)::BIGINT AS encounter_rows
FROM cells LEFT JOIN entities USING (entity_type, presence)
GROUP BY ALL
