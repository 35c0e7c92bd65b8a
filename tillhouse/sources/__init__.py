"""Source file readers and checks for data loss during ingestion."""
