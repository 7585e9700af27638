"""Generic DataFrame operators: ordered fill and dense keys, interval merging,
connected components, and join helpers."""
