"""Structured Streaming flows: file ingest to bronze, silver refreshes, running counts."""
