-- uses: records
SELECT DISTINCT line1, line2, city, state, postal_code, practice_site_id FROM records
