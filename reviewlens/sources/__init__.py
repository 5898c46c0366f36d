"""Reading and writing tables, JSON-lines ingest and model storage."""
