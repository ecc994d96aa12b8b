"""Structured Streaming versions of the ingest, upsert and report jobs."""
