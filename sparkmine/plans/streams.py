"""Streaming jobs run to completion over a stored table.

Each job starts its stream over the whole table with an ``availableNow``
trigger, waits until every file is consumed, and returns the maintained
output table.  Output and checkpoint go to a fresh folder under the shared
work folder (``spark.checkpoint.dir``), so a run starts from the beginning;
a long-running deployment calls the ``start_*`` functions of
:mod:`sparkmine.streaming` with fixed paths instead and resumes from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkmine.session import fresh_path
from sparkmine.streaming import review_pages as page_stream
from sparkmine.streaming import star_counts as count_stream

REVIEW_STREAM_STAR_COUNTS_SQL = """
SELECT CAST(date_trunc('month', review_time) AS DATE) AS review_month, overall,
       CAST(count(DISTINCT review_id) AS BIGINT) AS n_reviews
FROM product_reviews
GROUP BY 1, 2
"""


def review_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned airline reviews maintained by the page stream, after consuming every page."""
    root = fresh_path(spark, "review-page-stream")
    query = page_stream.start_review_page_stream(
        spark, os.path.join(data_dir, "review_pages.parquet"), os.path.join(root, "out"),
        os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return page_stream.read_review_table(spark, os.path.join(root, "out"))


def review_stream_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per review month and star value, kept by the counting stream."""
    root = fresh_path(spark, "star-count-stream")
    query = count_stream.start_star_count_stream(
        spark, os.path.join(data_dir, "product_reviews.parquet"), os.path.join(root, "out"),
        os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return count_stream.read_star_counts(spark, os.path.join(root, "out"))
