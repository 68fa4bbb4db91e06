-- uses: records
WITH pairs AS (
    SELECT raw_npi, name_key, repaired_npi,
           levenshtein(regexp_replace(raw_npi, '[^0-9]', '', 'g'), repaired_npi)::INT AS distance,
           encounter_count
    FROM (SELECT npi AS raw_npi, name_key, count(*) AS encounter_count FROM records
          WHERE NOT from_registry AND npi IS NOT NULL AND NOT check_digit_ok GROUP BY ALL)
    JOIN (SELECT DISTINCT npi AS repaired_npi, name_key FROM records
          WHERE from_registry AND check_digit_ok) USING (name_key)
)
SELECT * FROM pairs
QUALIFY distance <= 2 AND count(*) OVER (PARTITION BY raw_npi, name_key ORDER BY distance) = 1
