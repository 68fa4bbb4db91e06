-- uses: records
SELECT npi AS provider_npi,
       first(specialty ORDER BY from_registry DESC, specialty) FILTER (specialty IS NOT NULL)
           AS primary_specialty,
       first(source ORDER BY from_registry DESC) FILTER (specialty IS NOT NULL) AS specialty_source
FROM records
WHERE npi IS NOT NULL
GROUP BY npi
