"""Sparse hashed features of texts, and fitting of models on shards of a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.llm.hashing import Slice, slices
from sparkmine.session import materialize


class Features(NamedTuple):
    """Feature ``index`` and ``value`` pairs of several texts; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    bounds: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Per text, the sum of ``terms``, which has one row per feature."""
        total = np.zeros((len(terms) + 1, *terms.shape[1:]))
        np.cumsum(terms, axis=0, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def count_features(hashes: list[np.ndarray], texts: list[np.ndarray], n_texts: int, buckets: int) -> Features:
    """Hash terms into ``buckets`` and count them per text; ``texts`` names the text of each hash."""
    keys = np.concatenate([text * buckets + (h % np.uint64(buckets)).astype(np.int64)
                           for text, h in zip(texts, hashes)])
    keys, counts = np.unique(keys, return_counts=True)
    return Features(np.searchsorted(keys, np.arange(n_texts + 1) * buckets), keys % buckets, counts.astype(np.float64))


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the share of rows kept from training: those whose key's CRC-32 leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``docs`` (all, if fewer) that have a label, as (key, text, label), chosen by hash."""
    labels = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.col(label).cast("double")).alias("label"))
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(key, "text").join(chosen, key)


def fit_on_shards(sample: DataFrame, key: str, extract: Callable[[Slice], Features],
                  train: Callable[[np.ndarray, Features, np.ndarray], np.ndarray], start: np.ndarray,
                  rounds: int, shard_rows: int = 5_000) -> np.ndarray:
    """Fit model parameters on parts of a sample in parallel and average them, ``rounds`` times over.

    ``train`` gets the current parameters, the features of a shard's texts and
    their labels, and returns new parameters.  A shard has about ``shard_rows``
    rows; the driver gets only their average, whose size is fixed.  Without any labelled row the start values are returned.
    """
    @F.arrow_udf("array<struct<i: int, v: float>>")
    def features_of(text: pa.Array) -> pa.Array:
        parts = []
        for part in slices(text):
            f = extract(part)
            pairs = pa.StructArray.from_arrays([f.index.astype(np.int32), f.value.astype(np.float32)], ["i", "v"])
            parts.append(pa.ListArray.from_arrays(f.bounds.astype(np.int32), pairs))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("i", pa.int32()), ("v", pa.float32())])))

    spark = sample.sparkSession
    table = materialize(sample.select(key, "label", features_of("text").alias("features")), "labelled-features")
    shards = max(1, round(table.count() / shard_rows))
    # Shards are groups, not partitions, so their size does not depend on how the session partitions its shuffles.
    table = table.select("label", "features", F.xxhash64(key).alias("place")).withColumn("shard", F.pmod("place", F.lit(shards)))
    parameters = start
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(parameters)

        def fit(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place").combine_chunks()
            lists = rows["features"].combine_chunks()
            pairs = lists.flatten()
            bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
            found = Features(bounds, pairs.field("i").to_numpy(), pairs.field("v").to_numpy().astype(np.float64))
            new = train(sent.value, found, rows["label"].to_numpy()).ravel()
            used = np.flatnonzero(new)
            return pa.table({"i": np.append(used, -1), "v": np.append(new[used], 1.0)})

        # Parameters are added up on the executors; number -1 counts the shards.
        sums = table.groupBy("shard").applyInArrow(fit, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).toArrow()
        at, total = sums["i"].to_numpy(), sums["v"].to_numpy()
        if len(at):
            parameters = np.zeros(start.size)
            parameters[at[at >= 0]] = total[at >= 0] / total[at < 0]
            parameters = parameters.reshape(start.shape)
    return parameters
