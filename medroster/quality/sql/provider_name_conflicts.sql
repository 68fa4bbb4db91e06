-- uses: records
WITH observed AS (
    SELECT npi, name_key AS observed_key, count(*) AS encounter_count,
           count(*) / sum(count(*)) OVER (PARTITION BY npi) AS encounter_share
    FROM records
    WHERE NOT from_registry AND is_valid AND name_key IS NOT NULL
    GROUP BY npi, name_key
),
-- DuckDB measures distance in bytes, so each wide character is swapped for a lower-case letter.
pairs AS (
    SELECT *, array_to_string(list_sort(list_distinct(
                  regexp_extract_all(observed_key || nearest_key, '[^\x00-\x7f]'))), '') AS wide
    FROM observed
    JOIN (SELECT DISTINCT npi, name_key AS nearest_key
          FROM records WHERE from_registry AND name_key IS NOT NULL) USING (npi)
)
SELECT npi AS provider_npi, observed_key, nearest_key,
       levenshtein(translate(observed_key, wide, 'abcdefghijklmnopqrstuvwxyz'),
                   translate(nearest_key, wide, 'abcdefghijklmnopqrstuvwxyz'))::INT AS distance,
       encounter_count, encounter_share
FROM pairs
QUALIFY distance > 0
    AND row_number() OVER (PARTITION BY npi, observed_key ORDER BY distance, nearest_key) = 1
