-- Both feeds' raw lines with their verdict and, if they are one JSON object, that object.
WITH lines AS (
    SELECT 'NPI Registry' AS source, 'practice_address' AS address_field, * FROM registry_lines
    UNION ALL
    SELECT 'InternalPatientSystem', 'encounter_location_address', * FROM encounter_lines
),
parsed AS (
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{')
                   THEN raw_line::JSON END AS doc
    FROM lines
)
SELECT *, json_extract(doc, address_field) AS address,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN doc IS NULL THEN 'malformed_json'
            WHEN json_type(address) NOT IN ('OBJECT', 'NULL') THEN 'bad_address'
            ELSE 'good' END AS verdict
FROM parsed
