WITH RECURSIVE reviewed AS (
    SELECT *, list_sort([
        sha1(array_to_string([
            replace(upper(replace(regexp_replace(coalesce(field, ''),
                '^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$', '', 'g'),
                'ß', 'SS')), '  ', ' ')
            FOR field IN [side.line1, side.city, side.state, side.postal_code, side.line2]], '|'))[:16]
        FOR side IN [left_address, right_address]]) AS ids
    FROM site_match_reviews
),
verdicts AS (
    SELECT ids[1] AS a, ids[2] AS b, last(is_match ORDER BY queued_ts, review_id) AS is_match
    FROM reviewed
    WHERE is_match IS NOT NULL AND ids[1] <> ids[2] AND NOT list_contains(ids, '500fdcc0491c0a59')
    GROUP BY ALL
),
edges(a, b) AS (
    SELECT a, b FROM verdicts WHERE is_match UNION ALL SELECT b, a FROM verdicts WHERE is_match
),
reached(site, root) AS (
    SELECT unnest([a, b]), unnest([a, b]) FROM verdicts
    UNION
    SELECT b, root FROM reached JOIN edges ON site = a WHERE root < b
),
members AS (
    SELECT site AS practice_site_id, min(root) AS merged_site_id FROM reached GROUP BY ALL
),
denials AS (
    SELECT x.merged_site_id, count(*) AS contradictions
    FROM verdicts
    JOIN members x ON x.practice_site_id = a
    JOIN members y ON y.practice_site_id = b
    WHERE NOT is_match AND x.merged_site_id = y.merged_site_id
    GROUP BY ALL
)
SELECT practice_site_id, merged_site_id, count(*) OVER (PARTITION BY merged_site_id) AS group_size,
       coalesce(contradictions, 0) AS contradictions
FROM members LEFT JOIN denials USING (merged_site_id)
