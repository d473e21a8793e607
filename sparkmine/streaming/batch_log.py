"""Idempotent micro-batch output tables for ``foreachBatch`` sinks.

A streaming job writes each micro-batch into its own folder
``<table>/batch_id=<n>`` with mode ``overwrite``.  Spark's checkpoint replays
an unfinished batch with the same id and the same input after a restart, so a
replay replaces that folder instead of adding a second copy: the table is
exactly-once without a transactional table format.

Readers see the table through :func:`read_log` (all batches, with the
``batch_id`` partition column) and resolve "latest per key" themselves, which
is how the jobs here express an upsert: merge on read, one partially
aggregated group-by or a semi-join, never a rewrite of old batches.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the batch's own partition folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(os.path.join(table_path, f"{BATCH_COLUMN}={batch_id}"))


def read_log(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All rows written so far (``schema`` as DDL), with ``batch_id``; empty before the first batch."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    try:
        return spark.read.schema(full).parquet(table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)


def latest_by_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of each key from the highest batch that wrote it.

    ``max_by`` over a struct is partially aggregated, so a key updated in
    every batch costs one partial row per task before the shuffle.
    """
    last = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_last")
    return log.groupBy(*keys).agg(last).select(*keys, *[F.col("_last")[v].alias(v) for v in values])


def source_path(path: str) -> str:
    """A path Spark's file stream source accepts for a table stored as one file or a folder.

    The file source takes a plain path as its base folder, which fails for a
    table kept as a single file.  A glob that matches exactly the table's own
    path works for a single file and for a folder of parts alike.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"
