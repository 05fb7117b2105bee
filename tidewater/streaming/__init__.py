"""Structured Streaming ingest and incremental pipelines."""
