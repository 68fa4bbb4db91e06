-- uses: records
SELECT npi AS provider_npi, min(ingest_ts) AS opened_ts, registered_ts,
       count(*) AS waiting_encounters, if(registered_ts IS NULL, 'open', 'closed') AS case_status
FROM records
LEFT JOIN (SELECT npi, min(ingest_ts) AS registered_ts FROM records WHERE from_registry GROUP BY npi)
    USING (npi)
WHERE NOT from_registry AND is_valid AND (registered_ts IS NULL OR registered_ts > ingest_ts)
GROUP BY npi, registered_ts
