WITH nulls AS (
    SELECT 'registry' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM registry) ON COLUMNS(*))
    UNION ALL
    SELECT 'encounters', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM encounters) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value AS null_count, value = 0 AS passed FROM nulls
