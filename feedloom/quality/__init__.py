"""Data quality checks that profile records and detect data loss in cleaning and along the ingestion paths."""
