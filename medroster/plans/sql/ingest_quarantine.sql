-- uses: judged_lines
SELECT source, line_id, file_name, raw_line, verdict AS reason
FROM judged_lines
WHERE verdict NOT IN ('good', 'blank')
