"""Structured Streaming jobs: validated ingest and the continuously maintained hourly rollup."""
