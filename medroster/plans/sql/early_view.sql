-- uses: records, early_providers, early_sites
-- The gold view of the loads before the cutoff, without its constant source column.
SELECT * EXCLUDE (source_system)
FROM (SELECT DISTINCT npi AS provider_npi, practice_site_id
      FROM records WHERE is_early AND NOT from_registry AND npi IS NOT NULL)
JOIN early_providers USING (provider_npi)
JOIN early_sites USING (practice_site_id)
