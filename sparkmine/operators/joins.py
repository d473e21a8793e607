"""Joins with lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table.

    Spark broadcasts the lookup side if its measured size in bytes is below the
    session's limit; otherwise adaptive execution splits keys that are skewed.
    """
    return big.join(small, on, how)
