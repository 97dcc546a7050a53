"""Reports over the star schema. Parameters are named after the input tables."""
