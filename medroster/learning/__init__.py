"""Models for record linkage and missing-value imputation."""
