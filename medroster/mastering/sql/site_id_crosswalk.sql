-- uses: standard_records
SELECT practice_site_id, std_site_id, count(*) AS record_count,
       count(*) OVER (PARTITION BY std_site_id) AS merged_id_count,
       practice_site_id <> std_site_id AS id_changed
FROM standard_records
GROUP BY practice_site_id, std_site_id
