"""Data quality checks, and audits of the load, clean and merge steps."""
