-- uses: standard_records
WITH sites AS (
    SELECT npi AS provider_npi, ingest_ts AS moved_ts, min(std_site_id) AS to_site_id
    FROM standard_records
    WHERE from_registry AND is_valid AND has_std_address
    GROUP BY ALL
)
SELECT provider_npi, moved_ts, lag(moved_ts) OVER w AS previous_ts,
       lag(to_site_id) OVER w AS from_site_id, to_site_id,
       row_number() OVER (PARTITION BY provider_npi, to_site_id ORDER BY moved_ts) > 1 AS is_return
FROM sites
WINDOW w AS (PARTITION BY provider_npi ORDER BY moved_ts)
QUALIFY from_site_id <> to_site_id
