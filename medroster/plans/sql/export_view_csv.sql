-- uses: gold_view
SELECT * FROM gold_view
