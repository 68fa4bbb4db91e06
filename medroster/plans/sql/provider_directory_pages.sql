-- uses: provider_directory
WITH counted AS (
    SELECT *, greatest(ceil(site_count / 100), 1)::INT AS page_count FROM provider_directory
)
SELECT provider_npi, canonical_provider_name, primary_specialty, site_count, page::INT AS page,
       page_count, sites[page * 100 - 99:page * 100] AS sites
FROM (SELECT *, unnest(generate_series(1, page_count)) AS page FROM counted)
