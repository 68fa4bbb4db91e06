-- uses: judged_lines
SELECT source, file_name, count(*) AS line_count,
       count(*) FILTER (verdict = 'good') AS good_count,
       count(*) FILTER (verdict = 'blank') AS blank_count,
       count(*) FILTER (verdict NOT IN ('good', 'blank')) AS quarantined_count
FROM judged_lines
GROUP BY ALL
