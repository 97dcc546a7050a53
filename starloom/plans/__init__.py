"""Record and table definitions used to derive projections, schemas and DDL."""
