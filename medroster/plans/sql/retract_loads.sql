-- uses: gold_view, shown_records
WITH remaining AS (
    FROM shown_records WHERE date_trunc('month', ingest_ts) <> DATE '2025-06-01'
),
providers AS (
    SELECT npi AS provider_npi,
           coalesce(min(provider_name) FILTER (from_registry), min(provider_name))
               AS canonical_provider_name,
           min(specialty) FILTER (from_registry) AS primary_specialty
    FROM remaining GROUP BY npi
),
sites AS (
    SELECT practice_site_id,
           coalesce(min(COLUMNS('practice_(?:name|line.|city|state|postal)')) FILTER (from_registry),
                    min(COLUMNS('practice_(?:name|line.|city|state|postal)')))
    FROM remaining GROUP BY practice_site_id
),
later AS (
    FROM gold_view WHERE false
    UNION ALL BY NAME
    SELECT *, 'InternalPatientSystem' AS source_system
    FROM (SELECT DISTINCT npi AS provider_npi, practice_site_id FROM remaining WHERE NOT from_registry)
    JOIN providers USING (provider_npi)
    JOIN sites USING (practice_site_id)
)
SELECT *, 'deleted' AS retract_action
FROM gold_view ANTI JOIN later USING (provider_npi, practice_site_id)
UNION ALL SELECT *, 'updated' FROM (FROM later EXCEPT FROM gold_view)
UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM gold_view)
