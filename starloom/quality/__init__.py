"""Data quality checks for the input feed (pre-load) and the star schema (post-load)."""
