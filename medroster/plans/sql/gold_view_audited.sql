-- uses: gold_view
SELECT *, '2026-04-01' AS ingest_date, 'local-demo-001' AS build_id FROM gold_view
