"""Data sources: CSV folders, topics and stored tables."""
