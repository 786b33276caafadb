"""Structured Streaming versions of the rate ingestion and price restatement jobs."""
