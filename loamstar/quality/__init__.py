"""Data quality audits for the source tables and star schemas."""
