"""Structured Streaming versions of the monthly and per-contract answers and the typed ingest."""
