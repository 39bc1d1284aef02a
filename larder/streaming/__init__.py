"""Structured Streaming jobs: the ingest stream and the tables it writes."""
