-- uses: judged_lines
WITH good AS (
    SELECT *, regexp_extract(doc->>'encounter_ts',
               '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)(Z|[+-]\d\d:\d\d)?$',
               ['day', 'clock', 'zone']) AS ts
    FROM judged_lines
    WHERE source = 'InternalPatientSystem' AND verdict = 'good'
)
SELECT doc->>'internal_patient_id' AS internal_patient_id,
       doc->>'treating_provider_npi' AS treating_provider_npi,
       doc->>'treating_provider_name' AS treating_provider_name,
       doc->>'encounter_location_name' AS encounter_location_name,
       address->>'line1' AS line1, address->>'line2' AS line2, address->>'city' AS city,
       address->>'state' AS state, address->>'postal_code' AS postal_code,
       make_timestamp(epoch_us(try_cast(
           ts.day || ' ' || ts.clock || if(ts.zone = '', 'Z', ts.zone) AS TIMESTAMPTZ)))
           AS encounter_ts,
       doc->>'source_system' AS source_system,
       doc->>'treating_provider_specialty' AS treating_provider_specialty
FROM good
