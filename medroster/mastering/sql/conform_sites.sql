-- uses: shown_records
SELECT practice_site_id, canonical_practice_name, practice_line1, practice_line2, practice_city,
       practice_state, practice_postal, source AS last_seen_source
FROM shown_records
