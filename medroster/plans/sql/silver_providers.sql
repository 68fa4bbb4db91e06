-- uses: records
SELECT npi AS provider_npi,
       min(provider_name) FILTER (from_registry) AS provider_name_npi,
       min(provider_name) FILTER (NOT from_registry) AS provider_name_internal,
       min(specialty) FILTER (from_registry) AS specialty_npi,
       if(bool_or(from_registry), 'NPI Registry', 'InternalPatientSystem') AS last_seen_source,
       coalesce(provider_name_npi, provider_name_internal) AS canonical_provider_name,
       specialty_npi AS primary_specialty
FROM records
GROUP BY npi
