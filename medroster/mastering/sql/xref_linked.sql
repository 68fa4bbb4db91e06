-- uses: resolved_records
SELECT provider_npi, practice_site_id, max(link_method) AS link_method
FROM resolved_records
WHERE link_method <> 'none'
GROUP BY ALL
