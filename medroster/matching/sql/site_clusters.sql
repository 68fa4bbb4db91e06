-- uses: standard_records, fuzzy_site_pairs
WITH RECURSIVE sites AS (
    SELECT std_site_id, count(*) AS record_count FROM standard_records WHERE has_std_address
    GROUP BY ALL
),
edges(a, b) AS (
    SELECT site_id_a, site_id_b FROM fuzzy_site_pairs
    UNION ALL
    SELECT site_id_b, site_id_a FROM fuzzy_site_pairs
),
reached(std_site_id, root) AS (
    SELECT std_site_id, std_site_id FROM sites
    UNION
    SELECT b, root FROM reached JOIN edges ON std_site_id = a WHERE root < b
)
SELECT std_site_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       record_count,
       first_value(std_site_id) OVER (PARTITION BY cluster_id ORDER BY record_count DESC, std_site_id)
           AS survivor_site_id
FROM sites
JOIN (SELECT std_site_id, min(root) AS cluster_id FROM reached GROUP BY ALL) USING (std_site_id)
