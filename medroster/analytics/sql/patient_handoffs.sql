-- uses: records
WITH steps AS (
    SELECT patient_id, lag(npi) OVER w AS from_npi, npi AS to_npi,
           (epoch_us(encounter_ts) - epoch_us(lag(encounter_ts) OVER w)) / 3600e6 AS gap_hours
    FROM (SELECT DISTINCT patient_id, encounter_ts, npi FROM records
          WHERE is_valid AND patient_id IS NOT NULL AND encounter_ts IS NOT NULL)
    WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_ts, npi)
)
SELECT from_npi, to_npi, count(*) AS handoff_count, count(DISTINCT patient_id) AS patient_count,
       avg(gap_hours) AS mean_gap_hours
FROM steps
WHERE from_npi <> to_npi AND gap_hours <= 720
GROUP BY ALL
