-- uses: standard_records
WITH registered AS (
    SELECT npi, first(std_site_id ORDER BY ingest_ts DESC, std_site_id) FILTER (has_std_address)
                    AS registered_site_id
    FROM standard_records
    WHERE from_registry AND is_valid
    GROUP BY npi
),
recent AS (
    SELECT npi, std_site_id, count(*) AS visits
    FROM standard_records
    WHERE has_std_address AND encounter_ts >= TIMESTAMP '2025-10-01'
    GROUP BY ALL
)
SELECT npi AS provider_npi, registered_site_id,
       first(std_site_id ORDER BY visits DESC, std_site_id) AS busiest_site_id,
       coalesce(sum(visits), 0)::BIGINT AS recent_count,
       coalesce(sum(visits) FILTER (std_site_id = registered_site_id), 0)::BIGINT AS matching_count,
       CASE WHEN registered_site_id IS NULL THEN 'no_address' WHEN recent_count = 0 THEN 'inactive'
            WHEN matching_count > 0 THEN 'confirmed' ELSE 'elsewhere' END AS address_status
FROM registered LEFT JOIN recent USING (npi)
GROUP BY npi, registered_site_id
