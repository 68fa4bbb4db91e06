-- uses: resolved_records
SELECT practice_site_id, name_key,
       CASE WHEN NOT has_address THEN 'no_address' WHEN name_key IS NULL THEN 'no_name'
            WHEN candidate_count > 1 THEN 'ambiguous' ELSE 'no_candidate' END AS reason,
       count(*) AS encounter_count, count(DISTINCT patient_id) AS patient_count,
       max(encounter_ts) AS last_encounter_ts
FROM resolved_records
WHERE link_method = 'none'
GROUP BY ALL
