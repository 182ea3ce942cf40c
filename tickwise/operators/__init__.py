"""DataFrame operators: each takes and returns DataFrames and runs on any size."""
