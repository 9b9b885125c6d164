"""Data quality reports for raw and stored data, and audits of the cleaning step."""
