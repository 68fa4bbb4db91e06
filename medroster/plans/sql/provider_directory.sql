-- uses: gold_providers, gold_sites, gold_xref
WITH site_lists AS (
    SELECT provider_npi,
           list(struct_pack(practice_site_id, canonical_practice_name, practice_line1,
                            practice_line2, practice_city, practice_state, practice_postal)
                ORDER BY practice_site_id) AS sites
    FROM gold_xref JOIN gold_sites USING (practice_site_id)
    WHERE practice_site_id <> '500fdcc0491c0a59'
    GROUP BY provider_npi
)
SELECT provider_npi, canonical_provider_name, primary_specialty,
       coalesce(len(sites), 0)::INT AS site_count, coalesce(sites, []) AS sites
FROM gold_providers LEFT JOIN site_lists USING (provider_npi)
WHERE regexp_full_match(provider_npi, '[0-9]{10}')
