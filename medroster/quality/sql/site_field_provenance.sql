-- uses: conform_sites
WITH offers AS (
    SELECT *, last_seen_source = 'NPI Registry' AS from_registry
    FROM conform_sites UNPIVOT INCLUDE NULLS (value FOR field_name IN (
        canonical_practice_name, practice_line1, practice_line2, practice_city, practice_state,
        practice_postal))
)
SELECT practice_site_id, field_name,
       coalesce(min(value) FILTER (from_registry), min(value)) AS chosen_value,
       max(last_seen_source) FILTER (value IS NOT NULL) AS chosen_source,
       count(DISTINCT value) FILTER (from_registry) AS registry_values,
       count(DISTINCT value) FILTER (NOT from_registry) AS encounter_values,
       count(DISTINCT value) > 1 AS is_disputed
FROM offers
GROUP BY practice_site_id, field_name
