-- uses: gold_view
SELECT CASE grouping(practice_state, practice_city, primary_specialty)
            WHEN 0 THEN 'specialty' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END
           AS summary_level,
       practice_state, practice_city, primary_specialty,
       count(DISTINCT provider_npi) AS provider_count,
       count(DISTINCT practice_site_id) AS site_count, count(*) AS link_count
FROM gold_view
WHERE regexp_full_match(provider_npi, '[0-9]{10}') AND practice_site_id <> '500fdcc0491c0a59'
GROUP BY ROLLUP (practice_state, practice_city, primary_specialty)
HAVING count(*) > 0
