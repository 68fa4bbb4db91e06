-- uses: records
SELECT npi AS provider_npi, practice_site_id,
       if(from_registry, 'affiliated', 'provider_at') AS relationship_type, source AS source_system,
       count(*) AS record_count, max(ingest_ts) AS last_ingest_ts,
       count(*) OVER (PARTITION BY npi, practice_site_id) = 2 AS confirmed
FROM records
WHERE is_valid AND has_address
GROUP BY npi, practice_site_id, from_registry, source
