-- uses: full_build
WITH providers AS (
    SELECT npi AS provider_npi, min(source) AS provider_first_seen_source,
           max(source) AS provider_last_seen_source
    FROM records GROUP BY npi
),
sites AS (
    SELECT practice_site_id, min(source) AS site_first_seen_source,
           max(source) AS site_last_seen_source
    FROM records GROUP BY practice_site_id
)
SELECT *, '2026-04-01' AS ingest_date, 'local-demo-001' AS build_id
FROM full_build JOIN providers USING (provider_npi) JOIN sites USING (practice_site_id)
