-- uses: usable_encounters
WITH days AS (
    SELECT *, coalesce(day - lag(day) OVER w > 90, true) AS starts_period
    FROM (SELECT DISTINCT provider_npi, practice_site_id, encounter_ts::DATE AS day
          FROM usable_encounters WHERE encounter_ts IS NOT NULL)
    WINDOW w AS (PARTITION BY provider_npi, practice_site_id ORDER BY day)
),
numbered AS (
    SELECT *, sum(starts_period::INT) OVER w::INT AS period_number
    FROM days
    WINDOW w AS (PARTITION BY provider_npi, practice_site_id ORDER BY day)
)
SELECT provider_npi, practice_site_id, period_number, min(day) AS period_start,
       max(day) AS period_end, count(*) AS active_days
FROM numbered
GROUP BY ALL
