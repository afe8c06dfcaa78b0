"""Structured Streaming jobs: continuous ingest of landed files and live top movers."""
