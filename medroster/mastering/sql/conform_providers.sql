SELECT npi AS provider_npi, provider_name AS provider_name_npi, NULL AS provider_name_internal,
       primary_specialty AS specialty_npi, 'NPI Registry' AS last_seen_source
FROM registry
UNION ALL
SELECT treating_provider_npi, NULL, treating_provider_name, NULL, 'InternalPatientSystem'
FROM encounters
