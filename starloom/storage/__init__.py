"""Storage backends for job output: Parquet folders on shared storage, and relational databases."""
