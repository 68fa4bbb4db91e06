-- uses: records
-- The records with what they offer for their site.
SELECT *, site_name AS canonical_practice_name,
       upper(replace(trim(COLUMNS('^(line1|line2|city|state|postal)(_code)?$'), ' '), 'ß', 'SS'))
           AS "practice_\1"
FROM records
