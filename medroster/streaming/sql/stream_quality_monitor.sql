-- uses: records
SELECT ingest_ts::DATE AS ingest_date, count(*) AS row_count,
       count(*) - count(npi) AS null_npi_count, count(npi) FILTER (NOT is_valid) AS invalid_npi_count,
       count(*) FILTER (NOT has_address) AS no_address_count,
       count(*) FILTER (encounter_ts IS NULL OR encounter_ts > ingest_ts) AS bad_time_count,
       count(*) FILTER (NOT is_valid) * 10 > count(*) AS is_alert
FROM records
WHERE NOT from_registry
GROUP BY 1
