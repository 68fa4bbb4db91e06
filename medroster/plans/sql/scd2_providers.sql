-- uses: records
WITH states AS (
    SELECT npi AS provider_npi, min(provider_name) AS canonical_provider_name,
           min(specialty) AS primary_specialty, ingest_ts AS record_start_ts
    FROM records
    WHERE from_registry AND is_valid
    GROUP BY ALL
),
versions AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY provider_npi ORDER BY record_start_ts)
    QUALIFY row_number() OVER w = 1
         OR canonical_provider_name IS DISTINCT FROM lag(canonical_provider_name) OVER w
         OR primary_specialty IS DISTINCT FROM lag(primary_specialty) OVER w
)
SELECT *, lead(record_start_ts) OVER (PARTITION BY provider_npi ORDER BY record_start_ts)
              AS record_end_ts,
       record_end_ts IS NULL AS is_current
FROM versions
