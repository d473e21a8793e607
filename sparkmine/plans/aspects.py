"""Jobs over stored aspect-sentiment model output (``aspect_results``).

Each record carries parallel arrays, one entry per aspect the model found in
the sentence.  The jobs flatten those arrays into one row per aspect and
summarise sentiment per aspect term.  Everything is a row-local explode
followed by one partially aggregated group-by, so no record is ever gathered
with others except inside the final (small) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.sources.tables import read_table

ASPECT_MENTIONS_SQL = """
SELECT result_id, CAST(i - 1 AS INTEGER) AS aspect_no, aspect[i] AS aspect,
       CAST(position[i] AS INTEGER[]) AS positions, sentiment[i] AS sentiment,
       CAST(confidence[i] AS DOUBLE) AS confidence, CAST(list_max(probs[i]) AS DOUBLE) AS top_prob
FROM (SELECT *, generate_subscripts(aspect, 1) AS i FROM aspect_results)
"""

ASPECT_SENTIMENT_SUMMARY_SQL = f"""
SELECT lower(trim(aspect, ' \t\r\n')) AS aspect_key, sentiment, CAST(count(*) AS BIGINT) AS n_mentions,
       avg(confidence) AS avg_confidence
FROM ({ASPECT_MENTIONS_SQL}) m
GROUP BY 1, 2
"""


def explode_aspects(results: DataFrame) -> DataFrame:
    """One row per aspect entry of each record; parallel arrays are read by index.

    A parallel array shorter than ``aspect`` gives null for that field; a
    record with no aspects gives no rows.
    """
    exploded = results.select("result_id", "position", "sentiment", "probs", "confidence",
                              F.posexplode("aspect").alias("aspect_no", "aspect"))
    i = F.col("aspect_no")
    return exploded.select(
        "result_id", i.cast("int").alias("aspect_no"), "aspect",
        F.get("position", i).cast("array<int>").alias("positions"),
        F.get("sentiment", i).alias("sentiment"),
        F.get("confidence", i).cast("double").alias("confidence"),
        F.array_max(F.get("probs", i)).cast("double").alias("top_prob"))


def summarize_aspect_sentiment(mentions: DataFrame) -> DataFrame:
    """Mentions and mean confidence per (normalised aspect, sentiment).

    The aspect key ignores case and surrounding whitespace.  The group-by is
    partially aggregated on the map side, so a very frequent aspect term costs
    one partial row per task, not one shuffled row per mention.
    """
    key = F.lower(F.trim(F.col("aspect"), F.lit(" \t\r\n")))
    return (mentions.groupBy(key.alias("aspect_key"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n_mentions"), F.avg("confidence").alias("avg_confidence")))


def aspect_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per aspect found in the stored model output."""
    return explode_aspects(read_table(spark, data_dir, "aspect_results"))


def aspect_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mention count and mean confidence per aspect term and sentiment."""
    return summarize_aspect_sentiment(aspect_mentions(spark, data_dir))
