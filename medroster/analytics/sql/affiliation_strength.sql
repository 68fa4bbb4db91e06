-- uses: usable_encounters
SELECT provider_npi, practice_site_id, count(*) AS visit_count,
       count(DISTINCT patient_id) AS patient_count,
       count(DISTINCT encounter_ts::DATE) AS active_days, max(encounter_ts) AS last_encounter_ts,
       count(*) / sum(count(*)) OVER (PARTITION BY provider_npi) AS visit_share,
       row_number() OVER (PARTITION BY provider_npi
                          ORDER BY count(*) DESC, max(encounter_ts) DESC NULLS LAST,
                                   practice_site_id) = 1 AS is_primary
FROM (SELECT DISTINCT * FROM usable_encounters)
GROUP BY provider_npi, practice_site_id
