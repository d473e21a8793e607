"""Continuous cleaning of crawled airline-review pages.

Pages arrive as files in a folder (one table, many files, in fetch order).
Each micro-batch:

1. validates its pages -- a page without any review article is written to
   the ``quarantine`` table with the reason, for inspection;
2. records every page's ``(url, fetched_at, page_id)`` in the ``fetches``
   table, quarantined pages included, since an empty later fetch of a url
   still replaces what its earlier fetch held;
3. extracts and cleans the reviews of all its pages into the ``reviews``
   table.

All three are written per batch id (see :mod:`sparkmine.streaming.batch_log`),
so a restart replays an unfinished batch in place and the checkpoint keeps
the source offsets: nothing is skipped or repeated.  The maintained review
table is the upsert by url of everything written so far: the reviews of each
url's latest fetch (largest ``fetched_at``, then ``page_id``), resolved on
read with a partially aggregated group-by over the small ``fetches`` table
and a semi-join.  It therefore does not depend on how pages were cut into
batches, or on arrival order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.plans.airline import CLEAN_COLUMNS, clean_review_articles
from sparkmine.sources import review_pages as rp
from sparkmine.streaming.batch_log import read_log, source_path, write_batch

# Table schemas as DDL strings.
PAGE_SCHEMA = "page_id bigint, airline string, page_no int, url string, fetched_at timestamp, html string"
FETCH_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
QUARANTINE_SCHEMA = "page_id bigint, url string, fetched_at timestamp, reason string"
REVIEW_SCHEMA = ", ".join(f"{c} {t}" for c, t in CLEAN_COLUMNS)
NO_ARTICLE = "no review article"


def _tables(output_path: str) -> dict[str, str]:
    return {name: os.path.join(output_path, name) for name in ("fetches", "quarantine", "reviews")}


def process_batch(pages: DataFrame, batch_id: int, output_path: str) -> None:
    """Validate, record and clean one micro-batch of pages (idempotent per ``batch_id``)."""
    tables = _tables(output_path)
    pages = pages.dropDuplicates(["page_id"]).persist()
    articles = rp.review_articles(pages).persist()
    try:
        write_batch(pages.select("page_id", "url", "fetched_at"), tables["fetches"], batch_id)
        bad = (pages.join(articles.select("page_id").distinct(), "page_id", "left_anti")
               .select("page_id", "url", "fetched_at", F.lit(NO_ARTICLE).alias("reason")))
        write_batch(bad, tables["quarantine"], batch_id)
        write_batch(clean_review_articles(articles).drop("badge"), tables["reviews"], batch_id)
    finally:
        articles.unpersist()
        pages.unpersist()


def start_review_page_stream(spark: SparkSession, pages_path: str, output_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``pages_path`` into ``output_path``.

    ``checkpoint_path`` must stay the same across restarts (it holds the
    source offsets and batch ids).  With ``available_now`` the query works
    off everything present and stops; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path(pages_path))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, output_path))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_review_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained review table: reviews of each url's latest recorded fetch.

    The latest fetch also names the batch that recorded it, so a page that
    was delivered twice contributes its reviews once.
    """
    tables = _tables(output_path)
    fetches = read_log(spark, tables["fetches"], FETCH_SCHEMA)
    reviews = read_log(spark, tables["reviews"], REVIEW_SCHEMA)
    latest = (fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id", "batch_id")).alias("m"))
              .select("m.page_id", "m.batch_id"))
    return reviews.join(latest, ["page_id", "batch_id"], "left_semi").select(*[c for c, _ in CLEAN_COLUMNS])


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """Pages set aside by validation, with the reason."""
    return read_log(spark, _tables(output_path)["quarantine"], QUARANTINE_SCHEMA).drop("batch_id")
