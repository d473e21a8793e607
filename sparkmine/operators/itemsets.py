"""Basket item sets: cardinality, positional k-combinations, frequent pairs.

Baskets are ``basket_id, items array<string>`` rows (see
``sources.text_tables.read_baskets``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_cardinality(baskets: DataFrame) -> DataFrame:
    """One row ``n_items``: distinct item strings over all baskets (case-sensitive)."""
    return (baskets.select(F.explode("items").alias("item")).distinct()
            .agg(F.count(F.lit(1)).alias("n_items")))


def itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """All k-combinations of positions of each basket, items in position order.

    Generated inside each basket row by k nested ``posexplode`` over the
    remaining suffix, so there is no shuffle and no filtered cross product:
    exactly C(n, k) rows per basket.  k = 0 gives one empty itemset.
    """
    if k == 0:
        return baskets.select("basket_id", F.array().cast("array<string>").alias("itemset"))
    df = baskets.select("basket_id", "items", F.lit(0).alias("_next"))
    picked = []
    for step in range(k):
        rest = F.slice("items", F.col("_next") + 1, F.greatest(F.size("items") - F.col("_next"), F.lit(0)))
        df = df.select("*", F.posexplode(rest).alias(f"_p{step}", f"_i{step}"))
        df = df.withColumn("_next", F.col("_next") + F.col(f"_p{step}") + 1).drop(f"_p{step}")
        picked.append(f"_i{step}")
    return df.select("basket_id", F.array(*picked).alias("itemset"))


def frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    """Unordered pairs of distinct non-empty items in at least ``min_support`` of non-empty baskets.

    Apriori pruning: an item in a frequent pair is itself frequent, so baskets
    are first reduced to frequent items.  The frequent-item table is bounded:
    at most (mean distinct items per basket) / min_support rows, whatever the
    number of baskets, which keeps the pruning join a broadcast.
    """
    sets = (baskets.select("basket_id", F.array_sort(F.array_distinct(F.filter("items", lambda x: x != "")))
                           .alias("items"))
            .where(F.size("items") > 0))
    n = sets.count()
    threshold = min_support * n
    item_counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("c"))
    frequent = item_counts.where(F.col("c") >= threshold).select("item")
    exploded = sets.select("basket_id", F.explode("items").alias("item"))
    kept = (exploded.join(F.broadcast(frequent), "item", "left_semi")
            .groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .where(F.size("items") >= 2))
    pairs = itemsets(kept.select("basket_id", "items"), 2)
    counts = (pairs.select(F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"))
              .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_baskets")))
    return (counts.where(F.col("n_baskets") >= threshold)
            .select("item_a", "item_b", "n_baskets", (F.col("n_baskets") / F.lit(float(n))).alias("support")))
