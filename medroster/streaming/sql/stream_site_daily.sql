-- uses: records
SELECT practice_site_id, encounter_ts::DATE AS encounter_date,
       count(*) FILTER (NOT is_late) AS encounter_count,
       count(DISTINCT npi) FILTER (NOT is_late AND is_valid) AS provider_count,
       count(*) FILTER (is_late) AS late_count
FROM (SELECT *, ingest_ts > encounter_ts + INTERVAL 168 HOURS AS is_late FROM records)
WHERE encounter_ts IS NOT NULL
GROUP BY ALL
