-- uses: records
SELECT npi AS provider_npi, provider_name, source AS first_seen_source, source AS last_seen_source,
       strftime(ingest_ts, '%Y-%m-%d') AS ingest_date
FROM records
