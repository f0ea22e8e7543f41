"""Structured Streaming jobs: continuous ingest of chain logs and a live hourly rollup."""
