"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh sources.

Each stage is a function of (spark, docs, data_dir) and works on all documents
that the stage before it kept.  Stages keep the columns of ``documents``; the last one adds ``copy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm import decontamination, lines, mixing, near_duplicates, quality
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

# A text is only rejected if the classifier clearly takes it for a bad one.
REJECTED_BELOW = 0.4
# Documents whose shingle sets are alike to this percentage are near duplicates.
ALIKE_PERCENT = 80


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, does not reject."""
    weights = quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality.quality_score(weights) >= REJECTED_BELOW)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those that had nothing else to say are left out."""
    cleaned = lines.without_repeated_lines(docs, dropped="_dropped").where("_dropped = 0 OR text RLIKE '[^\\\\s]'")
    return cleaned.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    surplus = near_duplicates.near_duplicate_groups(docs, percent=ALIKE_PERCENT).where("NOT kept").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), out="_passages")
    return found.where(F.size("_passages.hits") == 0).drop("_passages")


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that every source has its target share."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", good_quality),
    ("lines", without_repeated_lines),
    ("near-duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", weighted_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written, so lost work starts from the last one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
