"""Batch loads, table maintenance and exports for the star schema."""
