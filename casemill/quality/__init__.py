"""Data quality audits for defects in the raw data that silently change labels."""
