-- uses: silver_xref, silver_providers, silver_sites
SELECT provider_npi, canonical_provider_name, primary_specialty, practice_site_id,
       canonical_practice_name, practice_line1, practice_line2, practice_city, practice_state,
       practice_postal, silver_xref.last_seen_source AS source_system
FROM silver_xref
LEFT JOIN silver_providers USING (provider_npi)
LEFT JOIN silver_sites USING (practice_site_id)
