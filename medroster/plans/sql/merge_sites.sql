-- uses: gold_sites, early_sites
SELECT n.*, CASE WHEN o.source_system IS NULL THEN 'inserted'
                 WHEN o IS NOT DISTINCT FROM n THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM gold_sites n LEFT JOIN early_sites o ON n.practice_site_id = o.practice_site_id
