-- uses: patient_handoffs
WITH RECURSIVE nodes AS (
    SELECT npi, sum(incoming)::BIGINT AS handoffs_in, sum(outgoing)::BIGINT AS handoffs_out
    FROM (SELECT from_npi AS npi, 0 AS incoming, handoff_count AS outgoing FROM patient_handoffs
          UNION ALL
          SELECT to_npi, handoff_count, 0 FROM patient_handoffs)
    GROUP BY npi
),
scores AS (
    SELECT 0 AS step, npi, 1::DOUBLE AS score FROM nodes
    UNION ALL
    SELECT step + 1, npi,
           0.15 + 0.85 * (coalesce(received, 0)
                          + sum(if(handoffs_out = 0, score, 0)) OVER () / count(*) OVER ())
    FROM scores
    JOIN nodes USING (npi)
    LEFT JOIN (SELECT to_npi AS npi, sum(s.score * handoff_count / n.handoffs_out) AS received
               FROM patient_handoffs
               JOIN scores s ON s.npi = from_npi
               JOIN nodes n ON n.npi = from_npi
               GROUP BY to_npi) USING (npi)
    WHERE step < 20
)
SELECT npi AS provider_npi, score AS influence, handoffs_in, handoffs_out
FROM scores JOIN nodes USING (npi)
WHERE step = 20
