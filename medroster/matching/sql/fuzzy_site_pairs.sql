-- uses: standard_records
WITH doors AS (
    SELECT DISTINCT std_site_id, std_line1, std_postal[:5] AS postal_area,
           split_part(std_line1, ' ', 1) AS house_number, coalesce(std_line2, '') AS unit
    FROM standard_records
),
-- DuckDB measures distance in bytes, so each wide character is swapped for a lower-case letter.
pairs AS (
    SELECT a.std_site_id AS site_id_a, b.std_site_id AS site_id_b,
           a.std_line1 AS line_a, b.std_line1 AS line_b,
           array_to_string(list_sort(list_distinct(
               regexp_extract_all(a.std_line1 || b.std_line1, '[^\x00-\x7f]'))), '') AS wide
    FROM doors a JOIN doors b USING (postal_area, house_number, unit)
    WHERE a.std_site_id < b.std_site_id
)
SELECT site_id_a, site_id_b,
       min(levenshtein(translate(line_a, wide, 'abcdefghijklmnopqrstuvwxyz'),
                       translate(line_b, wide, 'abcdefghijklmnopqrstuvwxyz')))::INT AS distance
FROM pairs
GROUP BY ALL
HAVING distance <= 2
