-- uses: gold_providers, early_providers
SELECT n.*, CASE WHEN o.source_system IS NULL THEN 'inserted'
                 WHEN o IS NOT DISTINCT FROM n THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM gold_providers n
LEFT JOIN early_providers o ON n.provider_npi IS NOT DISTINCT FROM o.provider_npi
