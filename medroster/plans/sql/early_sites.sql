-- uses: shown_records
-- The gold sites of the loads before the cutoff.
SELECT practice_site_id,
       min(if(from_registry, '1', '2')
           || COLUMNS('^(canonical_practice_name|practice_(line.|city|state|postal))$'))[2:] AS "\1",
       max(source) AS source_system
FROM shown_records
WHERE is_early
GROUP BY practice_site_id
