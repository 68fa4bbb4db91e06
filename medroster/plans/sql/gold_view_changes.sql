-- uses: gold_view, early_view
SELECT n.provider_npi, n.practice_site_id,
       if(o.provider_npi IS NULL, 'added', 'changed') AS change_type,
       CASE WHEN o.provider_npi IS NOT NULL THEN concat_ws(',',
           if(o.canonical_practice_name IS DISTINCT FROM n.canonical_practice_name,
              'canonical_practice_name', NULL),
           if(o.canonical_provider_name IS DISTINCT FROM n.canonical_provider_name,
              'canonical_provider_name', NULL),
           if(o.practice_city IS DISTINCT FROM n.practice_city, 'practice_city', NULL),
           if(o.practice_line1 IS DISTINCT FROM n.practice_line1, 'practice_line1', NULL),
           if(o.practice_line2 IS DISTINCT FROM n.practice_line2, 'practice_line2', NULL),
           if(o.practice_postal IS DISTINCT FROM n.practice_postal, 'practice_postal', NULL),
           if(o.practice_state IS DISTINCT FROM n.practice_state, 'practice_state', NULL),
           if(o.primary_specialty IS DISTINCT FROM n.primary_specialty, 'primary_specialty', NULL))
       END AS changed_columns
FROM gold_view n LEFT JOIN early_view o USING (provider_npi, practice_site_id)
WHERE changed_columns IS DISTINCT FROM ''
