-- uses: gold_sites, gold_xref
WITH buildings AS (
    SELECT practice_site_id,
           sha1(array_to_string(
               [replace(upper(regexp_replace(coalesce(field, ''),
                        '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')),
                        '  ', ' ')
                FOR field IN [practice_line1, practice_city, practice_state, practice_postal, '']],
               '|'))[:16] AS building_id
    FROM gold_sites
    WHERE practice_site_id <> '500fdcc0491c0a59'
)
SELECT building_id, count(DISTINCT practice_site_id) AS site_count,
       count(DISTINCT practice_site_id) FILTER (practice_site_id <> building_id) AS unit_count,
       count(provider_npi) AS link_count, count(DISTINCT provider_npi) AS provider_count
FROM buildings
LEFT JOIN (FROM gold_xref WHERE regexp_full_match(provider_npi, '[0-9]{10}'))
    USING (practice_site_id)
GROUP BY building_id
