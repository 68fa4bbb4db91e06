-- uses: gold_providers, gold_sites, gold_xref, early_providers, early_sites, early_view
WITH counts AS (
    SELECT 'gold_providers' AS table_name,
           (SELECT count(*) FROM early_providers) AS first_rows,
           (SELECT count(*) FROM early_providers WHERE provider_npi IS NULL) AS first_nulls,
           count(*) AS second_rows, count(*) FILTER (provider_npi IS NULL) AS second_nulls
    FROM gold_providers
    UNION ALL
    SELECT 'gold_sites', (SELECT count(*) FROM early_sites), 0, count(*), 0 FROM gold_sites
    UNION ALL
    SELECT unnest(['gold_xref', 'gold_view']), (SELECT count(*) FROM early_view), 0,
           (SELECT count(*) FROM gold_xref), 0
)
SELECT 1 AS release_number, table_name, first_rows AS staged_rows, first_nulls AS null_key_rows,
       true AS published, first_rows AS live_rows
FROM counts
UNION ALL
SELECT 2, table_name, second_rows, second_nulls, max(second_nulls) OVER () = 0,
       if(max(second_nulls) OVER () = 0, second_rows, first_rows)
FROM counts
