"""Data quality checks on raw tables and financial reconciliation for the warehouse."""
