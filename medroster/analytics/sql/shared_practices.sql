-- uses: standard_records
WITH evidence AS (
    SELECT npi AS provider_npi,
           if(std_line1 IS NULL, NULL,
              concat_ws(', ', concat_ws(' ', std_line1, std_line2),
                        coalesce(std_postal[:5], std_city))) AS workplace,
           count(DISTINCT patient_id) AS patients
    FROM standard_records
    WHERE NOT from_registry AND check_digit_ok
    GROUP BY ALL
),
providers AS (
    SELECT provider_npi,
           first(workplace ORDER BY patients DESC, workplace)
               FILTER (patients >= 2 AND workplace IS NOT NULL) AS workplace,
           count(workplace) FILTER (patients >= 2) AS site_count
    FROM evidence
    GROUP BY provider_npi
)
SELECT provider_npi, min(provider_npi) OVER practice AS practice_id,
       count(*) OVER practice AS provider_count, site_count, workplace
FROM providers
WINDOW practice AS (PARTITION BY workplace, if(workplace IS NULL, provider_npi, NULL))
