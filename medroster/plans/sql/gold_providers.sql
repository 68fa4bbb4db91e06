-- uses: silver_providers
SELECT provider_npi, canonical_provider_name, primary_specialty, last_seen_source AS source_system
FROM silver_providers
