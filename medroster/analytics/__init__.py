"""Reports on provider-site affiliations and patient flow between providers."""
