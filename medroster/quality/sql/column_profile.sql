WITH registry_text AS (
    SELECT npi, provider_name, primary_specialty, practice_name, source_system,
           practice_address.line1 AS "practice_address.line1",
           practice_address.line2 AS "practice_address.line2",
           practice_address.city AS "practice_address.city",
           practice_address.state AS "practice_address.state",
           practice_address.postal_code AS "practice_address.postal_code"
    FROM registry
),
encounter_text AS (
    SELECT internal_patient_id, treating_provider_npi, treating_provider_name,
           encounter_location_name, source_system, treating_provider_specialty,
           encounter_location_address.line1 AS "encounter_location_address.line1",
           encounter_location_address.line2 AS "encounter_location_address.line2",
           encounter_location_address.city AS "encounter_location_address.city",
           encounter_location_address.state AS "encounter_location_address.state",
           encounter_location_address.postal_code AS "encounter_location_address.postal_code"
    FROM encounters
),
-- The row that is not real keeps the columns of an empty table in the result.
cells AS (
    SELECT 'registry' AS table_name, *
    FROM (SELECT true AS is_real, * FROM registry_text UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_real)))
    UNION ALL
    SELECT 'encounters', *
    FROM (SELECT true AS is_real, * FROM encounter_text UNION ALL BY NAME SELECT false AS is_real)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_real)))
),
counts AS (
    SELECT table_name, column_name, value, count(*) FILTER (is_real) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(n) FILTER (value IS NULL)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL
