"""Structured Streaming jobs that load the star schema and incrementally maintain materialized views."""
