-- uses: silver_providers
SELECT provider_npi, provider_name_npi, provider_name_internal, specialty_npi FROM silver_providers
