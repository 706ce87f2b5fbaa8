"""Data sources for each ingestion stage: poll responses, messages, the lake and the raw table."""
