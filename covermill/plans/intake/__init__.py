"""Claims ingestion: loading extract files and maintaining the latest claim versions."""
