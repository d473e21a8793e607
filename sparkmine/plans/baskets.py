"""Shopping-basket jobs over ``basket_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import itemsets as its
from sparkmine.sources.tables import read_table
from sparkmine.sources.text_tables import read_baskets

# Itemset size of the combination job and support threshold of the pair job.
ITEMSET_SIZE = 3
PAIR_MIN_SUPPORT = 0.002

_FIELD = "regexp_replace(f, '^\\s+|\\s+$', '', 'g')"
# A field, quoted or not, with the comma after it.
_FIELD_AND_COMMA = r'(\s*"(?:[^"]|"")*"\s*|[^,]*),'
BASKETS_SQL = f"""
WITH raw AS (
  SELECT line_no AS basket_id,
    CASE WHEN regexp_replace(line, '^\\s+|\\s+$', '', 'g') = '' THEN []::VARCHAR[]
         ELSE list_transform(regexp_extract_all(line || ',', '{_FIELD_AND_COMMA}', 1), lambda f: {_FIELD}) END AS fs
  FROM basket_lines
),
baskets AS (
  SELECT basket_id, list_transform(fs, lambda t:
    CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"')
         THEN regexp_replace(replace(substr(t, 2, length(t) - 2), '""', '"'), '^\\s+|\\s+$', '', 'g') ELSE t END) AS items
  FROM raw
)
"""

BASKET_ITEM_CARDINALITY_SQL = BASKETS_SQL + """
SELECT CAST(count(DISTINCT item) AS BIGINT) AS n_items FROM (SELECT unnest(items) AS item FROM baskets)
"""

BASKET_ITEMSETS_SQL = BASKETS_SQL + """,
e AS (SELECT basket_id, generate_subscripts(items, 1) AS i, unnest(items) AS item FROM baskets)
SELECT e1.basket_id, [e1.item, e2.item, e3.item] AS itemset
FROM e e1 JOIN e e2 ON e1.basket_id = e2.basket_id AND e2.i > e1.i
          JOIN e e3 ON e3.basket_id = e1.basket_id AND e3.i > e2.i
"""

FREQUENT_ITEM_PAIRS_SQL = BASKETS_SQL + f""",
s AS (SELECT basket_id, list_distinct(list_filter(items, lambda x: x <> '')) AS items FROM baskets),
ne AS (SELECT * FROM s WHERE len(items) > 0),
n AS (SELECT count(*) AS n FROM ne),
e AS (SELECT DISTINCT basket_id, unnest(items) AS item FROM ne),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_baskets
      FROM e a JOIN e b ON a.basket_id = b.basket_id AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, CAST(n_baskets AS BIGINT) AS n_baskets, n_baskets / n AS support
FROM p, n WHERE n_baskets >= {PAIR_MIN_SUPPORT} * n
"""


def _baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_baskets(read_table(spark, data_dir, "basket_lines"))


def basket_item_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct items over all baskets."""
    return its.item_cardinality(_baskets(spark, data_dir))


def basket_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 3-item combination of positions of each basket."""
    return its.itemsets(_baskets(spark, data_dir), ITEMSET_SIZE)


def frequent_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item pairs in at least 0.2% of non-empty baskets, with support."""
    return its.frequent_pairs(_baskets(spark, data_dir), PAIR_MIN_SUPPORT)
