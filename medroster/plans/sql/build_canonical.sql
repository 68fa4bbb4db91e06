-- uses: gold_providers, gold_sites, gold_xref
-- Each gold table has its silver table's counts, and the view has those of the links.
WITH counts AS (
    SELECT ['silver_providers', 'gold_providers'] AS names, count(*) AS row_count,
           count(*) FILTER (provider_npi IS NULL) AS null_key_rows,
           count(*) FILTER (source_system = 'NPI Registry') AS registry_rows
    FROM gold_providers
    UNION ALL
    SELECT ['silver_sites', 'gold_sites'], count(*), 0,
           count(*) FILTER (source_system = 'NPI Registry')
    FROM gold_sites
    UNION ALL
    SELECT ['silver_xref', 'gold_xref', 'gold_view'], count(*), 0, 0 FROM gold_xref
)
SELECT unnest(names) AS table_name, row_count, null_key_rows, registry_rows FROM counts
