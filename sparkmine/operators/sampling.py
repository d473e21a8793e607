"""Exact-size, seeded, shuffle-light sampling by hash rank.

Each row's key is the lower-case hex MD5 of ``"<seed>:<id>"``; ordering rows
by key is a reproducible random permutation that any engine can recompute.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordering import global_rank


def hash_key(id_col: str, seed: int = 42) -> Column:
    """Lower-case hex MD5 of ``"<seed>:<id>"``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _proxy(key: Column) -> Column:
    # First 13 hex digits (52 bits) fit a double exactly and never decrease along the text order.
    return F.conv(F.substring(key, 1, 13), 16, 10).cast("double")


def with_hash_rank(df: DataFrame, id_col: str, seed: int = 42, part_cols: list[str] | None = None,
                   out: str = "hash_rank") -> DataFrame:
    """Add ``hash_key`` and its 1-based rank ``out`` (per ``part_cols``)."""
    keyed = df.withColumn("hash_key", hash_key(id_col, seed)).withColumn("_proxy", _proxy(F.col("hash_key")))
    ranked = global_rank(keyed, ["hash_key"], "_proxy", part_cols, out=out)
    return ranked.drop("_proxy")


def holdout_split(df: DataFrame, id_col: str, fraction: float, seed: int = 42, round_up: bool = True,
                  held: str = "validation", rest: str = "fit", part_cols: list[str] | None = None,
                  out: str = "split") -> DataFrame:
    """Label the ``fraction`` of rows with the smallest hash keys as ``held``.

    Sizes are exact: ceil (or floor) of ``fraction * n`` per ``part_cols`` group.
    """
    part_cols = part_cols or []
    ranked = with_hash_rank(df, id_col, seed, part_cols)
    sizes = ranked.groupBy(*part_cols).agg(F.count(F.lit(1)).alias("_n")).collect()
    take = {}
    for r in sizes:
        n = int(r["_n"])
        k = _share(fraction, n, round_up)
        take[tuple(r[c] for c in part_cols)] = k
    if part_cols:
        cond = F.lit(False)
        for keyvals, k in take.items():
            match = F.lit(True)
            for c, v in zip(part_cols, keyvals):
                match = match & (F.col(c) == F.lit(v))
            cond = cond | (match & (F.col("hash_rank") <= k))
    else:
        k = next(iter(take.values()), 0)
        cond = F.col("hash_rank") <= k
    return ranked.withColumn(out, F.when(cond, F.lit(held)).otherwise(F.lit(rest)))


def _share(fraction: float, n: int, round_up: bool) -> int:
    """ceil / floor of fraction * n in exact decimal arithmetic."""
    from decimal import Decimal
    v = Decimal(repr(fraction)) * n
    return int(math.ceil(v)) if round_up else int(math.floor(v))
