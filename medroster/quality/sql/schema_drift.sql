-- uses: judged_lines
WITH fields AS (
    SELECT source, file_name, line_id, address_field, member.key AS field_path, member.type
    FROM judged_lines, json_each(doc) AS member
    UNION
    SELECT source, file_name, line_id, address_field, address_field || '.' || member.key, member.type
    FROM judged_lines, json_each(if(json_type(address) = 'OBJECT', address, NULL)) AS member
),
typed AS (
    SELECT *,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
                ELSE 'number' END AS json_type,
           if(source = 'NPI Registry',
              ['npi', 'provider_name', 'primary_specialty', 'practice_name'],
              ['internal_patient_id', 'treating_provider_npi', 'treating_provider_name',
               'encounter_location_name', 'encounter_ts', 'treating_provider_specialty'])
           || ['source_system', address_field]
           || [address_field || '.' || name
               FOR name IN ['line1', 'line2', 'city', 'state', 'postal_code']] AS declared
    FROM fields
)
SELECT source, file_name, field_path, json_type, count(*) AS line_count,
       list_contains(declared, field_path)
       AND json_type IN ('null', if(field_path = address_field, 'object', 'string')) AS is_expected
FROM typed
GROUP BY ALL
