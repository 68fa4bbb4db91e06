-- uses: standard_records
WITH RECURSIVE listings AS (
    SELECT DISTINCT npi, name_key, if(has_std_address, std_site_id, NULL) AS site
    FROM standard_records
    WHERE from_registry AND is_valid
),
reached(npi, root) AS (
    SELECT npi, npi FROM listings
    UNION
    SELECT twin.npi, root
    FROM reached JOIN listings USING (npi) JOIN listings twin USING (name_key, site)
    WHERE root < twin.npi
)
SELECT npi AS provider_npi, min(root) AS cluster_id,
       count(*) OVER (PARTITION BY min(root)) AS cluster_size
FROM reached
GROUP BY npi
