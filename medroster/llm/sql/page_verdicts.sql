WITH rules(host, path, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'),
        ('com', '/de/', 'block')
),
parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, winner.rule, coalesce(winner.verdict, 'allow') AS verdict
FROM parsed AS p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules AS r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) AS winner ON true
