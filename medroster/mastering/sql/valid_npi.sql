-- uses: records
SELECT source, npi, count(*) AS record_count, is_valid, check_digit_ok FROM records GROUP BY ALL
