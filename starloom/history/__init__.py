"""History lost in last-write-wins tables: previous versions, erased values and row-level changes."""
