"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def word_count(text: str = "text") -> Column:
    """Words between spaces; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, volume: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``volume`` times the total size.  No target exceeds ``most`` times its
    source's size; what a full source leaves is shared again by weight.

    The sources that fill up are those with the least room per weight.  In that
    order, a source is full if sharing out what the earlier ones leave gives it at least its room.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    ranked = sizes.withColumns({
        "_weight": F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double"),
        "_room": F.col("source_size") * F.lit(float(most))})
    by_room = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, everyone = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) * F.lit(float(volume)) - F.coalesce(F.sum("_room").over(before), F.lit(0.0))
    level = left / (F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    leveled = ranked.withColumn("_level", level)
    whole = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_open = F.col("_level") * F.col("_weight") < F.col("_room")
    open_level = F.first(F.when(is_open, F.col("_level")), ignorenulls=True).over(whole)
    return (leveled.withColumn("target", F.least("_room", F.coalesce(open_level * F.col("_weight"), F.col("_room"))))
            .drop("_weight", "_room", "_level"))


def with_copies(docs: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, volume: float = 1.5,
                most: float = 2.0, seed: int = 11, out: str = "mix") -> DataFrame:
    """Add ``out`` to ``docs``: (size, source_size, target, copies), where ``copies`` says how often to take the row.

    A document is taken ``floor(rate)`` times, and once more with the rest of
    the rate as probability, decided by a hash of its key and text: reruns agree,
    and equal rows get equal decisions.  A null source is a source of its own.  Texts without words are
    treated alike and add nothing; a source without any words has rate 0.
    """
    sizes = docs.select("source", word_count().alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source.  As a written table its size is known, so Spark can decide whether to broadcast it.
    sources = materialize(source_targets(sizes, weights, volume, most), "source-targets").select(
        F.struct(F.col("source").alias("name"), "source_size", "target").alias("_source"))
    rate = F.when(F.col("_source.source_size") > 0, F.col("_source.target") / F.col("_source.source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col("text")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long").alias("copies")
    joined = docs.join(sources, docs["source"].eqNullSafe(F.col("_source.name")))
    return joined.withColumn(out, F.struct(word_count().alias("size"), "_source.source_size", "_source.target", copies)).drop("_source")


def mixed(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """``docs`` as the mix takes them: thinned or repeated rows, numbered from 1 in ``copy``."""
    planned = with_copies(docs, key, out="_mix", **settings)
    return planned.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_mix.copies")))).where("copy > 0").drop("_mix")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document in a mix of one and a half times the corpus."""
    plan = with_copies(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
