"""Publishes CSV files and decoded feeds to a topic, and decodes messages back into records."""
