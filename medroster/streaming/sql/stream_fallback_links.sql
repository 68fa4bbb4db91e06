-- uses: resolved_records
SELECT provider_npi, practice_site_id, max(link_method) AS link_method,
       count(*) FILTER (is_valid) AS npi_encounters,
       count(*) FILTER (NOT is_valid) AS address_encounters, min(ingest_ts) AS first_linked_ts
FROM resolved_records
WHERE provider_npi IS NOT NULL
GROUP BY ALL
