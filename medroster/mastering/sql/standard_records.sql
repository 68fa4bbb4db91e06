-- uses: records
-- The records with their standard address and its id.
WITH spaced AS (
    SELECT *,
           [nullif(trim(regexp_replace(upper(replace(field, 'ß', 'SS')),
                                       '[\t-\r\x1c-\x1f\x85\p{Z}.,]+', ' ', 'g'), ' '), '')
            FOR field IN [line1, line2, city, state, postal_code]] AS fields,
           (SELECT map(list(word), list(abbreviation)) FROM address_abbreviations) AS short
    FROM records
),
standard AS (
    SELECT * EXCLUDE (fields, short),
           array_to_string([coalesce(short[w], w) FOR w IN string_split(fields[1], ' ')], ' ')
               AS std_line1,
           array_to_string([coalesce(short[w], w) FOR w IN string_split(fields[2], ' ')], ' ')
               AS std_line2,
           fields[3] AS std_city, fields[4] AS std_state, fields[5] AS std_postal
    FROM spaced
)
SELECT *,
       sha1(concat(std_line1, '|', std_city, '|', std_state, '|', std_postal, '|', std_line2))[:16]
           AS std_site_id,
       coalesce(std_line1, std_line2, std_city, std_state, std_postal) IS NOT NULL AS has_std_address
FROM standard
