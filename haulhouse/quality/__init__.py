"""Data quality audits for the operational tables and star schema. Violations are returned as rows, never raised."""
