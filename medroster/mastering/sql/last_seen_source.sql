-- uses: entity_sightings
SELECT entity_type, provider_npi, practice_site_id, max(source) AS last_seen_source
FROM entity_sightings
GROUP BY ALL
