-- uses: records
WITH newest AS (
    SELECT *, min(ingest_ts) OVER (PARTITION BY npi) AS first_ingest_ts
    FROM records
    WHERE from_registry AND is_valid
    QUALIFY ingest_ts = max(ingest_ts) OVER (PARTITION BY npi)
)
SELECT npi AS provider_npi, min(provider_name) AS provider_name, min(specialty) AS primary_specialty,
       min(site_name) AS practice_name,
       min(practice_site_id) FILTER (has_address) AS practice_site_id,
       first_ingest_ts, ingest_ts AS last_ingest_ts
FROM newest
GROUP BY ALL
