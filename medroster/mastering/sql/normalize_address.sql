-- uses: records
SELECT DISTINCT line1, line2, city, state, postal_code,
       upper(replace(trim(COLUMNS('^(line1|line2|city|state|postal_code)$'), ' '), 'ß', 'SS'))
           AS "\1_norm"
FROM records
