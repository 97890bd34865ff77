"""Data I/O: raw tables, file ingestion, persisted tables and the shared scratch folder."""
