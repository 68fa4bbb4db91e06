-- uses: silver_sites
WITH located AS (
    SELECT practice_site_id, practice_postal[:5] AS postal_area, practice_city, practice_state
    FROM silver_sites
    WHERE regexp_matches(practice_postal, '^[0-9]{5}')
),
expected AS (
    SELECT postal_area, practice_city AS expected_city, practice_state AS expected_state,
           count(*) AS supporting_sites
    FROM located
    WHERE practice_city <> '' AND practice_state <> ''
    GROUP BY postal_area, practice_city, practice_state
    QUALIFY row_number() OVER (
        PARTITION BY postal_area ORDER BY count(*) DESC, practice_city, practice_state) = 1
)
SELECT *
FROM located JOIN expected USING (postal_area)
WHERE practice_city IS DISTINCT FROM expected_city OR practice_state IS DISTINCT FROM expected_state
