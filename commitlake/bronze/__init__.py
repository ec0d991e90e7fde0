"""Bronze layer: ingestion and data quality monitoring of the source's hourly dumps."""
