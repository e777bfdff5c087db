"""Raw data ingestion, validation and storage."""
