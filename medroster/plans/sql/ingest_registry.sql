-- uses: judged_lines
SELECT doc->>'npi' AS npi, doc->>'provider_name' AS provider_name,
       doc->>'primary_specialty' AS primary_specialty, doc->>'practice_name' AS practice_name,
       address->>'line1' AS line1, address->>'line2' AS line2, address->>'city' AS city,
       address->>'state' AS state, address->>'postal_code' AS postal_code,
       doc->>'source_system' AS source_system
FROM judged_lines
WHERE source = 'NPI Registry' AND verdict = 'good'
