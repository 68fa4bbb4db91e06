-- Both bronze tables in one shape, with the keys that the other statements go by.
WITH unioned AS (
    SELECT true AS from_registry, 'NPI Registry' AS source, npi, provider_name,
           primary_specialty AS specialty, practice_name AS site_name, practice_address AS address,
           NULL AS patient_id, NULL AS encounter_ts, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts
    FROM registry
    UNION ALL
    SELECT false, 'InternalPatientSystem', treating_provider_npi, treating_provider_name,
           treating_provider_specialty, encounter_location_name, encounter_location_address,
           internal_patient_id, make_timestamp(epoch_us(encounter_ts)),
           make_timestamp(epoch_us(ingest_ts))
    FROM encounters
),
cleaned AS (
    -- DuckDB upper-cases a sharp s to a capital one, so it is spelled out first.
    SELECT * EXCLUDE (address),
           address.line1, address.line2, address.city, address.state, address.postal_code,
           [replace(upper(replace(regexp_replace(coalesce(field, ''),
                    '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'),
                    'ß', 'SS')), '  ', ' ')
            FOR field IN [address.line1, address.city, address.state, address.postal_code,
                          address.line2]] AS key_parts,
           CASE WHEN contains(provider_name, ',')
                THEN trim(provider_name[instr(provider_name, ',') + 1:], ' ') || ' '
                     || trim(split_part(provider_name, ',', 1), ' ')
                ELSE provider_name END AS given_name_first
    FROM unioned
)
SELECT * EXCLUDE (given_name_first),
       sha1(array_to_string(key_parts, '|'))[:16] AS practice_site_id,
       key_parts <> ['', '', '', '', ''] AS has_address,
       coalesce(regexp_full_match(npi, '[0-9]{10}'), false) AS is_valid,
       CASE WHEN is_valid THEN list_sum(
                [CASE WHEN place % 2 = 1 THEN ('80840' || npi)[place]::INT
                      ELSE ('80840' || npi)[place]::INT * 2 % 10 + ('80840' || npi)[place]::INT // 5
                 END FOR place IN range(1, 16)]) % 10 = 0
            ELSE false END AS check_digit_ok,
       nullif(upper(replace(trim(given_name_first, ' '), 'ß', 'SS')), '') AS name_key,
       ingest_ts < TIMESTAMP '2025-10-01' AS is_early
FROM cleaned
