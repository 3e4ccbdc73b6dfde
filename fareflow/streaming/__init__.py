"""Structured Streaming jobs: continuous trip ingest and live rollups."""
