-- uses: records
SELECT 'provider' AS entity_type, npi AS provider_npi, NULL AS practice_site_id, source,
       ingest_ts::DATE AS seen
FROM records WHERE npi IS NOT NULL
UNION ALL
SELECT 'site', NULL, practice_site_id, source, ingest_ts::DATE FROM records
UNION ALL
SELECT 'link', npi, practice_site_id, source, ingest_ts::DATE
FROM records WHERE npi IS NOT NULL AND NOT from_registry
