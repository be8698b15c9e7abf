"""Data quality: model checks, check reports, and audits of the raw extracts."""
