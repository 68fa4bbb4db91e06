-- uses: xref_linked
SELECT *,
       row_number() OVER (PARTITION BY link_method
                          ORDER BY sha256('audit1|' || provider_npi || '|' || practice_site_id))::INT
           AS sample_rank,
       count(*) OVER (PARTITION BY link_method) AS stratum_size,
       stratum_size / least(stratum_size, 200) AS sample_weight
FROM xref_linked
QUALIFY sample_rank <= 200
