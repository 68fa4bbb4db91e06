-- uses: standard_records
SELECT DISTINCT line1, line2, city, state, postal_code,
       std_line1, std_line2, std_city, std_state, std_postal, std_site_id
FROM standard_records
