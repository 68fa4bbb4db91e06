-- uses: gold_providers, gold_sites, gold_xref
WITH checks(check_name, checked_rows, failed_rows) AS (
    SELECT 'registry_npi_valid', count(*), count(*) FILTER (NOT is_valid)
    FROM records WHERE from_registry
    UNION ALL
    SELECT 'registry_delivery_unique', count(*), count(*) FILTER (npi IS NOT NULL AND copies > 1)
    FROM (SELECT npi, count(*) OVER (PARTITION BY npi, ingest_ts) AS copies FROM registry)
    UNION ALL
    SELECT 'encounter_patient_present', count(*), count(*) - count(internal_patient_id)
    FROM encounters
    UNION ALL
    SELECT 'encounter_source_constant', count(*),
           count(*) FILTER (source_system IS DISTINCT FROM 'InternalPatientSystem')
    FROM encounters
    UNION ALL
    SELECT 'encounter_npi_registered', count(*),
           count(treating_provider_npi) FILTER (
               treating_provider_npi NOT IN (SELECT npi FROM registry WHERE npi IS NOT NULL))
    FROM encounters
    UNION ALL
    SELECT 'provider_key_present', count(*), count(*) - count(provider_npi) FROM gold_providers
    UNION ALL
    SELECT 'provider_key_unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY provider_npi) AS copies FROM gold_providers)
    UNION ALL
    SELECT 'site_key_unique', count(*), count(*) FILTER (copies > 1)
    FROM (SELECT count(*) OVER (PARTITION BY practice_site_id) AS copies FROM gold_sites)
    UNION ALL
    SELECT 'link_provider_exists', count(*), count(*) - count(p.provider_npi)
    FROM gold_xref LEFT JOIN gold_providers p USING (provider_npi)
    UNION ALL
    SELECT 'link_site_exists', count(*), count(*) - count(s.practice_site_id)
    FROM gold_xref LEFT JOIN gold_sites s USING (practice_site_id)
)
SELECT *, failed_rows = 0 AS passed FROM checks
