"""Running count of distinct product reviews per review month and star value.

Reviews arrive as files in a folder, in delivery order; a review may be
delivered more than once and may arrive long after it was written.  The
stream

* drops repeated deliveries with a stateful ``dropDuplicates`` on
  ``review_id``.  There is deliberately no watermark: a repeat can come at any
  time and late reviews must still count, so the seen-id state is kept for
  good.  It is spread over the state partitions (``spark.sql.shuffle.partitions``
  at the query's first start) and belongs in the RocksDB state store at scale;
* counts per ``(review_month, overall)`` in ``update`` mode, so each batch
  emits only the groups it changed;
* writes those changed groups per batch id (see
  :mod:`sparkmine.streaming.batch_log`).  The table read back takes, per
  group, the count of the latest batch that touched it.

Offsets and both state stores live in the checkpoint, so a restart neither
loses nor double-counts a review, whatever the batch boundaries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmine.streaming.batch_log import latest_by_key, read_log, source_path, write_batch

# Table schemas as DDL strings.
REVIEW_SCHEMA = ("review_id bigint, reviewer_id string, product_id string, overall double, review_text string, "
                 "summary string, review_time timestamp, verified boolean, vote string, ingested_at timestamp")
COUNT_SCHEMA = "review_month date, overall double, n_reviews bigint"
SECONDS_PER_DAY = 86400


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's month in UTC, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))
    return F.trunc(day, "month")


def star_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per (review month, overall); works on a stream or a table."""
    return (reviews.dropDuplicates(["review_id"])
            .groupBy(utc_month(F.col("review_time")).alias("review_month"), "overall")
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def start_star_count_stream(spark: SparkSession, reviews_path: str, output_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start the counting stream from ``reviews_path`` into ``output_path``.

    ``checkpoint_path`` must stay the same across restarts.
    """
    reader = spark.readStream.schema(REVIEW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = star_counts(reader.parquet(source_path(reviews_path)))
    table = os.path.join(output_path, "counts")
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: write_batch(df, table, bid))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_star_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The maintained counts: per group, the value of the latest batch that changed it."""
    log = read_log(spark, os.path.join(output_path, "counts"), COUNT_SCHEMA)
    return latest_by_key(log, ["review_month", "overall"], ["n_reviews"])
