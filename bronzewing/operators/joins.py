"""Joins between the large extract lines and small, derived key sets.

The key side (landings, months, airports) is small next to the lines but still
grows with the data set, so none is marked for broadcast: Spark broadcasts a side
whose size in bytes is below its threshold, and else shuffles and lets adaptive
execution split a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def keep_matching(big: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``big`` with a match in ``keys`` (left semi join)."""
    return big.join(keys, on, "left_semi")


def attach(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join columns of a small table to ``big``."""
    return big.join(small, on, how)
