"""Rule-based fuzzy matching and clustering of the resulting matches."""
