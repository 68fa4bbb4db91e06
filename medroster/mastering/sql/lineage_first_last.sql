-- uses: entity_sightings
SELECT entity_type, provider_npi, practice_site_id,
       first(source ORDER BY seen, source) AS first_seen_source, min(seen) AS first_seen_date,
       last(source ORDER BY seen, source) AS last_seen_source, max(seen) AS last_seen_date
FROM entity_sightings
GROUP BY ALL
