"""Null-safe equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame

def null_safe_join(
    left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``cols`` where null equals null, keeping one copy of each
    key column (the left one)."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"_r_{c}")
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in cols])
