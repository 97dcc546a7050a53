"""Exact pattern mining on the star schema: market basket analysis and entity resolution."""
