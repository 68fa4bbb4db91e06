-- uses: silver_providers
SELECT provider_npi, canonical_provider_name,
       CASE WHEN provider_name_npi IS NOT NULL THEN 'NPI Registry'
            WHEN provider_name_internal IS NOT NULL THEN 'InternalPatientSystem' END AS name_source
FROM silver_providers
