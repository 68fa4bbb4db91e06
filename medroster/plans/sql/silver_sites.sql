-- uses: shown_records
-- A leading 1 or 2 ranks the registry's values first and is cut off again.
SELECT practice_site_id,
       min(if(from_registry, '1', '2')
           || COLUMNS('^(canonical_practice_name|practice_(line.|city|state|postal))$'))[2:] AS "\1",
       max(source) AS last_seen_source
FROM shown_records
GROUP BY practice_site_id
