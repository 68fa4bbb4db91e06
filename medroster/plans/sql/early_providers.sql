-- uses: records
-- The gold providers of the loads before the cutoff.
SELECT npi AS provider_npi,
       min(if(from_registry, '1', '2') || provider_name)[2:] AS canonical_provider_name,
       min(specialty) FILTER (from_registry) AS primary_specialty, max(source) AS source_system
FROM records
WHERE is_early
GROUP BY npi
