-- uses: gold_xref, silver_providers
SELECT gold_xref.*, canonical_provider_name, primary_specialty
FROM gold_xref LEFT JOIN silver_providers USING (provider_npi)
