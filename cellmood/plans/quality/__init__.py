"""Data quality reports: column profiles, key audits, correlations and label distribution."""
