"""Structured Streaming forms of movement ingest, productivity and scan allocation."""
