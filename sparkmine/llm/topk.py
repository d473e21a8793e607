"""Exact top-k search over vectors with an impact-ordered, score-at-a-time index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.sources.tables import read_table

BLOCK_ROWS, GROUP_QUERIES, BATCH = 4096, 4096, 256


def quantised(vector: str, scale: float = 64.0) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null, infinite or not a number."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    broken = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~broken, F.transform(wide, lambda x: F.floor(x * scale)))


class ImpactIndex:
    """Postings of a block of integer vectors, in segments of equal component and value, largest impact first."""

    def __init__(self, vectors: np.ndarray):
        rows, dims = np.nonzero(vectors)
        values = vectors[rows, dims]
        order = np.lexsort((rows, values, dims, -np.abs(values)))
        self.vectors, self.rows, dims, values = vectors, rows[order], dims[order], values[order]
        cut = np.flatnonzero(np.diff(dims) | np.diff(values)) + 1
        self.starts = np.concatenate([[0], cut, [len(values)]]) if len(values) else np.zeros(1, np.int64)
        self.dims, self.impacts = dims[self.starts[:-1]], values[self.starts[:-1]]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query the rows that can be among its ``k`` best, all of those included, with exact scores.

        ``own[row, query]`` marks pairs that do not count.  All queries
        take in one segment after the other.  What the segments still to come can
        add to a score is at most the length of the query times that of the
        row's missing part.  Once this proves that few rows can still be among the best,
        only these are scored in full; without such a proof, all segments are read.
        """
        n, dims = self.vectors.shape
        largest = float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dims
        scores = np.zeros((n, len(queries)), np.int32 if largest < 2 ** 31 else np.int64)
        weights = np.ascontiguousarray(queries.T).astype(scores.dtype)
        missing = (self.vectors.astype(np.float64) ** 2).sum(1)
        reach = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        checks = set(np.searchsorted(self.starts, np.array([0.35, 0.5, 0.65, 0.8]) * len(self.rows)).tolist())
        possible = None
        for s, (dim, impact) in enumerate(zip(self.dims, self.impacts)):
            rows = self.rows[self.starts[s]: self.starts[s + 1]]
            scores[rows] += weights[dim] * scores.dtype.type(impact)
            missing[rows] -= float(impact) ** 2
            if s in checks and n > k:
                doubt = np.sqrt(np.maximum(missing, 0))[:, None] * reach + 1e-6
                least = np.where(own, -np.inf, scores - doubt)
                bar = np.partition(least, n - k, axis=0)[n - k]
                possible = (scores + doubt >= bar) & ~own
                if possible.sum() * dims < (len(self.rows) - self.starts[s + 1]) * len(queries) / 2:
                    break
        else:
            possible = None
        for q in range(len(queries)):
            if possible is None:
                rows = np.flatnonzero(~own[:, q])
                found = scores[rows, q].astype(np.int64)
            else:
                rows = np.flatnonzero(possible[:, q])
                found = self.vectors[rows] @ queries[q]
            yield rows, found


def top_k(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
          scale: float = 64.0) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every row that ``queries`` selects.

    Returns (query_id, rank, vec_id, score); ties go to the smaller id.  A row is
    never its own neighbour.  Vectors that are null or hold nulls or non-finite numbers, and rows without
    a key, take no part; of rows that share a key the smallest vector counts; components that a shorter
    vector lacks are 0.  Queries and rows meet in cells of bounded size, each with its own index.
    """
    rows = (vectors.select(F.col(key).cast("long").alias("id"), quantised(vector, scale).alias("v"), queries.alias("asks"))
            .where("id IS NOT NULL AND v IS NOT NULL").groupBy("id").agg(F.min("v").alias("v"), F.max("asks").alias("asks")))
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.max(F.size("v")).alias("dims")).first()
    blocks, groups, dims = -(-size.n // BLOCK_ROWS) or 1, -(-size.asking // GROUP_QUERIES) or 1, size.dims or 0

    def cells(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return side.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def padded(column: pd.Series) -> np.ndarray:
        out = np.zeros((len(column), dims), np.int64)
        for i, v in enumerate(column):
            out[i, : len(v)] = v
        return out

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("id")
        ids, index, found = held["id"].to_numpy(), ImpactIndex(padded(held["v"])), []
        for first in range(0, len(asking) if len(held) else 0, BATCH):
            part = asking.iloc[first: first + BATCH]
            names = part["id"].to_numpy()
            for name, (at, score) in zip(names, index.search(padded(part["v"]), ids[:, None] == names, k)):
                best = np.lexsort((ids[at], -score))[:k]
                found.append(np.stack([np.full(len(best), name), ids[at][best], score[best]], axis=1))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=["query_id", "vec_id", "score"])

    held = cells(rows, "block", blocks, "query_group", groups).groupBy("block", "query_group")
    asking = cells(rows.where("asks"), "query_group", groups, "block", blocks).groupBy("block", "query_group")
    best = held.cogroup(asking).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
