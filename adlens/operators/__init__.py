"""Table-level operators: each takes and returns DataFrames and adds no action of its own
unless it documents a size check."""
