-- uses: standard_records, resolved_records
WITH named AS (
    SELECT *, array_to_string([word FOR word IN regexp_split_to_array(name_key, '[ \t.,]')
                               IF word NOT IN ('', 'DR', 'MD', 'DO', 'NP', 'PHD')], ' ') AS loose_name
    FROM standard_records
    WHERE has_std_address AND loose_name <> ''
),
observed AS (
    SELECT std_site_id, loose_name, count(*) AS encounter_count
    FROM named
    SEMI JOIN (FROM resolved_records WHERE link_method = 'none') USING (practice_site_id, name_key)
    WHERE NOT from_registry AND NOT is_valid
    GROUP BY ALL
),
-- DuckDB measures distance in bytes, so each wide character is swapped for a lower-case letter.
pairs AS (
    SELECT *, array_to_string(list_sort(list_distinct(
                  regexp_extract_all(loose_name || listed_name, '[^\x00-\x7f]'))), '') AS wide
    FROM observed
    JOIN (SELECT DISTINCT std_site_id, loose_name AS listed_name, npi AS provider_npi
          FROM named WHERE from_registry AND is_valid) USING (std_site_id)
),
distances AS (
    SELECT std_site_id, loose_name, provider_npi,
           min(levenshtein(translate(loose_name, wide, 'abcdefghijklmnopqrstuvwxyz'),
                           translate(listed_name, wide, 'abcdefghijklmnopqrstuvwxyz')))::INT
               AS distance,
           encounter_count
    FROM pairs
    GROUP BY ALL
)
SELECT * FROM distances
QUALIFY distance <= 2 AND count(*) OVER (PARTITION BY std_site_id, loose_name ORDER BY distance) = 1
