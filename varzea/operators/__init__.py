"""DataFrame operators: each takes and returns DataFrames, with no I/O."""
