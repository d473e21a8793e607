"""Table profiles: null reports, schema profiles, value counts, correlations, group summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(names: list[str], value_cols: list) -> F.Column:
    """Rows ``(column_name, v1, v2, ...)`` from one wide row, via ``inline``."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias("column_name"), *vals) for n, vals in zip(names, value_cols)]))


def missing_report(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``column_name, n_missing, pct_missing`` for columns with nulls, in one pass.

    The percentage is rounded to 2 decimals, half to even.
    """
    cols = cols or df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_m{i}")
                                                     for i, c in enumerate(cols)])
    long = wide.select("_rows", _stack(cols, [[F.col(f"_m{i}").alias("n_missing")] for i in range(len(cols))]))
    return (long.where(F.col("n_missing") > 0)
            .select("column_name", "n_missing",
                    F.bround(F.col("n_missing") * 100.0 / F.col("_rows"), 2).alias("pct_missing")))


def profile(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """``column_name, data_type, n_non_null, n_rows`` per column, in one pass."""
    cols = df.columns
    types = types or {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    long = wide.select("n_rows", _stack(cols, [[F.lit(types[c]).alias("data_type"), F.col(f"_c{i}").alias("n_non_null")]
                                              for i, c in enumerate(cols)]))
    return long.select("column_name", "data_type", "n_non_null", "n_rows")


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``column_name, value, n, share`` per non-null value (as text) of each column.

    ``share`` divides by the column's non-null count.
    """
    long = df.select(_stack(cols, [[F.col(c).cast("string").alias("value")] for c in cols]))
    counts = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per (column, distinct value); totals per column come from the same small table.
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_t"))
    return counts.join(totals, "column_name").select("column_name", "value", "n",
                                                      (F.col("n") / F.col("_t")).alias("share"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """``col_a, col_b, r`` for every ordered pair, over rows where both are non-null.

    Null when fewer than two such rows or either column is constant on them.
    Each row is unpivoted into its complete pairs and aggregated per pair; the
    unpivot and the partial aggregate run in the same stage, so the pairs are
    never materialized.
    """
    pairs = [(a, b) for a in cols for b in cols]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).cast("double").alias("xa"),
                 F.col(b).cast("double").alias("xb")) for a, b in pairs])))
    stats = (long.where(F.col("xa").isNotNull() & F.col("xb").isNotNull())
             .groupBy("col_a", "col_b")
             .agg(F.count(F.lit(1)).alias("n"), F.covar_pop("xa", "xb").alias("c"),
                  F.var_pop("xa").alias("va"), F.var_pop("xb").alias("vb")))
    ok = (F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0)
    grid = df.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return grid.join(stats, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.when(ok, F.col("c") / F.sqrt(F.col("va") * F.col("vb"))).alias("r"))


def describe_by(df: DataFrame, key_cols: list[str], value_col: str) -> DataFrame:
    """``feature, value, n, mean, std, min, q25, q50, q75, max`` of ``value_col`` per feature value.

    Each of ``key_cols`` is a feature; null feature values are dropped.  Std is
    the sample std (null when n = 1); quartiles interpolate linearly.
    """
    long = df.select(F.col(value_col).cast("double").alias("_v"),
                     _stack(key_cols, [[F.col(c).cast("string").alias("value")] for c in key_cols]))
    v = F.col("_v")
    return (long.where(F.col("value").isNotNull())
            .groupBy(F.col("column_name").alias("feature"), "value")
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                 F.min(v).alias("min"), F.percentile(v, 0.25).alias("q25"), F.percentile(v, 0.5).alias("q50"),
                 F.percentile(v, 0.75).alias("q75"), F.max(v).alias("max")))


def histogram_by(df: DataFrame, key: str, col: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of ``col`` per ``key`` value, each over that group's own range.

    ``key, bin, bin_lo, bin_hi, n``; the last bin includes the maximum; empty
    bins are kept with n = 0; a constant group falls in bin 0 with width 0.
    """
    vals = df.where(F.col(col).isNotNull()).select(key, F.col(col).cast("double").alias("_x"))
    rng = vals.groupBy(key).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = vals.join(rng, key).select(
        key, F.when(F.col("_hi") == F.col("_lo"), F.lit(0))
        .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy(key, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = rng.select(key, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")) / bins
    return (grid.join(counts, [key, "bin"], "left")
            .select(key, "bin", (F.col("_lo") + F.col("bin") * w).alias("bin_lo"),
                    (F.col("_lo") + (F.col("bin") + 1) * w).alias("bin_hi"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))

