"""Structured Streaming ingest, alerting and micro-batch vault loading."""
