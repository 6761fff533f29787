"""Data quality: pre-load validation, post-load tests and audits, and data cleaning."""
