-- uses: records
SELECT practice_site_id, count(DISTINCT key_parts) AS address_count, count(*) AS record_count,
       min(array_to_string(key_parts, '|')) AS joined_text,
       if(count(DISTINCT array_to_string(key_parts, '|')) = 1, 'separator', 'hash') AS cause
FROM records
GROUP BY practice_site_id
HAVING address_count > 1
