-- uses: usable_encounters
WITH rosters AS (
    SELECT DISTINCT practice_site_id, date_trunc('month', encounter_ts)::DATE AS roster_month,
           provider_npi
    FROM usable_encounters
    WHERE encounter_ts IS NOT NULL
),
previous AS (
    SELECT * REPLACE ((roster_month + INTERVAL 1 MONTH)::DATE AS roster_month) FROM rosters
)
SELECT practice_site_id, roster_month, count(rosters.provider_npi) AS active_providers,
       count(*) FILTER (previous.provider_npi IS NULL) AS joined_providers,
       count(*) FILTER (rosters.provider_npi IS NULL) AS left_providers
FROM rosters FULL JOIN previous USING (practice_site_id, roster_month, provider_npi)
GROUP BY 1, 2
