-- uses: records
WITH ballots AS (
    SELECT practice_site_id, source, trim(site_name, ' ') AS name, count(*) AS votes
    FROM records
    WHERE trim(site_name, ' ') <> ''
    GROUP BY practice_site_id, source, name
    QUALIFY source = max(source) OVER (PARTITION BY practice_site_id)
)
SELECT practice_site_id, first(name ORDER BY votes DESC, name) AS canonical_practice_name,
       max(source) AS name_source, coalesce(max(votes), 0) AS winning_votes,
       coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM (SELECT DISTINCT practice_site_id FROM records WHERE has_address)
LEFT JOIN ballots USING (practice_site_id)
GROUP BY practice_site_id
