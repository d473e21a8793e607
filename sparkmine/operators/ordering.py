"""Order-dependent computations without a single-partition window.

A window ordered over a whole table runs in one task.  These helpers cut the
order key into ranges ("buckets"), run the window inside each range in
parallel, and add the small per-range totals that precede each range.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _n_buckets(df: DataFrame, n_buckets: int | None) -> int:
    if n_buckets:
        return n_buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def value_buckets(df: DataFrame, col: str, n_buckets: int | None = None,
                  out: str = "_bucket") -> DataFrame:
    """Add ``out``: the index of ``col``'s value range, ranges cut at approximate quantiles.

    Equal values always share a bucket, so ties never straddle a boundary.
    ``col`` must be numeric and non-null.
    """
    n = _n_buckets(df, n_buckets)
    probs = [i / n for i in range(1, n)]
    cuts = []
    if probs:
        row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 10000).alias("q")).first()
        cuts = sorted({float(x) for x in (row["q"] or []) if x is not None})
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf")] + cuts + [float("inf")]
    tmp = f"{out}_v"
    withv = df.withColumn(tmp, F.col(col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=out).transform(withv)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop(tmp)


def running_totals(df: DataFrame, order_col: str, sum_cols: list[str], descending: bool = False,
                   n_buckets: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows whose ``order_col`` is at or before this row's.

    Rows with equal ``order_col`` get the same totals (a range frame).  Work is
    spread over value buckets; only one row per bucket is combined globally.
    """
    b = value_buckets(df, order_col, n_buckets)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w = Window.partitionBy("_bucket").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    local = b.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in sum_cols])
    totals = b.groupBy("_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    wb = Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_tot_{c}").over(wb), F.lit(0)).alias(f"_off_{c}")
                                         for c in sum_cols])
    # One row per bucket: the bucket count is fixed by configuration, not by data.
    joined = local.join(F.broadcast(offsets), "_bucket")
    return joined.select(*df.columns, *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"{prefix}{c}")
                                       for c in sum_cols])


def _bucket_offsets(b: DataFrame, part_cols: list[str], count_name: str) -> DataFrame:
    """Rows before each (partition, bucket), from one row per bucket."""
    sizes = b.groupBy(*part_cols, "_bucket").agg(F.count(F.lit(1)).alias(count_name))
    w = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*part_cols, "_bucket", F.coalesce(F.sum(count_name).over(w), F.lit(0)).alias("_offset"))


def global_rank(df: DataFrame, order_cols: list, proxy_col: str, part_cols: list[str] | None = None,
                out: str = "rank", n_buckets: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order_cols`` order, per ``part_cols``.

    ``proxy_col`` is a numeric column that never decreases along the order (for
    example a numeric prefix of a hash string); it cuts the order into value
    buckets that are ranked in parallel, then shifted by the sizes of earlier
    buckets.  A low-cardinality ``part_cols`` (such as a binary label) does not
    serialize the work, because buckets split every partition.
    """
    part_cols = part_cols or []
    b = value_buckets(df, proxy_col, n_buckets)
    w = Window.partitionBy(*part_cols, "_bucket").orderBy(*order_cols)
    local = b.withColumn("_local", F.row_number().over(w))
    offsets = _bucket_offsets(b, part_cols, "_n")
    # One row per (partition value, bucket): bounded by the bucket count.
    joined = local.join(F.broadcast(offsets), [*part_cols, "_bucket"])
    return joined.select(*df.columns, (F.col("_local") + F.col("_offset")).alias(out))


def backfill(df: DataFrame, col: str, order_col: str, part_cols: list[str] | None = None,
             n_buckets: int | None = None) -> DataFrame:
    """Replace nulls of ``col`` by the next non-null value in ``order_col`` order, per ``part_cols``.

    Nulls after the last known value stay null.
    """
    part_cols = part_cols or []
    b = value_buckets(df, order_col, n_buckets)
    # From the end backwards, so that each row only adds to what the row before it has seen.
    backwards = (Window.partitionBy(*part_cols, "_bucket").orderBy(F.col(order_col).desc())
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = b.withColumn("_next", F.last(col, ignorenulls=True).over(backwards))
    firsts = (b.where(F.col(col).isNotNull()).groupBy(*part_cols, "_bucket")
              .agg(F.min_by(col, order_col).alias("_first")))
    buckets = b.select(*part_cols, "_bucket").distinct()
    later = Window.partitionBy(*part_cols).orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    carry = (buckets.join(firsts, [*part_cols, "_bucket"], "left")
             .select(*part_cols, "_bucket", F.first("_first", ignorenulls=True).over(later).alias("_carry")))
    # One row per (partition value, bucket).
    joined = local.join(F.broadcast(carry), [*part_cols, "_bucket"])
    return joined.select(*[F.coalesce(F.col(c), F.col("_next"), F.col("_carry")).alias(c) if c == col else F.col(c)
                           for c in df.columns])
