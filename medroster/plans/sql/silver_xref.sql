-- uses: link_candidates
SELECT DISTINCT provider_npi, practice_site_id, 'provider_at' AS relationship_type,
       'InternalPatientSystem' AS last_seen_source
FROM link_candidates
