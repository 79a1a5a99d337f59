"""Structured Streaming jobs (sources, deduplication, sinks)."""
