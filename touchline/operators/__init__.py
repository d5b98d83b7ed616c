"""Generic DataFrame operators: dedup, checks, merges and sketches."""
