-- uses: resolved_records
SELECT date_trunc('month', encounter_ts)::DATE AS encounter_month,
       nullif(upper(replace(trim(state, ' '), 'ß', 'SS')), '') AS state,
       count(*) AS encounter_count,
       count(*) FILTER (link_method = 'npi') AS npi_count,
       count(*) FILTER (link_method = 'address') AS address_count,
       count(*) FILTER (link_method = 'none') AS unlinked_count,
       count(provider_npi) / count(*) AS link_rate
FROM resolved_records
GROUP BY 1, 2
