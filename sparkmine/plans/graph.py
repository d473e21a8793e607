"""Friend-recommendation jobs over the ``friend_lists`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import graph
from sparkmine.sources.tables import read_table
from sparkmine.sources.text_tables import read_adjacency

# Users whose recommendations the lookup job reports.
LOOKUP_USER_IDS = [0, 1, 2, 5, 17, 40, 123, 1000, 10000002, 10000017, 999999999]

# DuckDB statement of the parsed adjacency entries, shared by the SQL below.
ENTRIES_SQL = """
WITH adj_rows AS (SELECT DISTINCT user_id, friends FROM friend_lists),
entries AS (
  SELECT user_id AS via, TRY_CAST(trim(x, ' \t\r\n') AS BIGINT) AS f
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS x FROM adj_rows)
  WHERE trim(x, ' \t\r\n') <> '' AND TRY_CAST(trim(x, ' \t\r\n') AS BIGINT) IS NOT NULL
),
"""

MUTUAL_FRIEND_COUNTS_SQL = ENTRIES_SQL + """
pairs AS (
  SELECT e1.f AS user_id, e2.f AS candidate_id, count(*) AS mutual_friends
  FROM entries e1 JOIN entries e2 ON e1.via = e2.via AND e1.f <> e2.f
  GROUP BY 1, 2
)
SELECT user_id, candidate_id, CAST(mutual_friends AS BIGINT) AS mutual_friends FROM pairs p
WHERE user_id IN (SELECT user_id FROM adj_rows)
  AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.via = p.user_id AND e.f = p.candidate_id)
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_friends FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_friends DESC, candidate_id) AS rank
  FROM ({MUTUAL_FRIEND_COUNTS_SQL}) m
) WHERE rank <= 10
"""

ADJACENCY_EDGES_SQL = ENTRIES_SQL + "SELECT via AS user_id, f AS friend_id FROM entries"

RECOMMENDATION_LOOKUP_SQL = f"""
SELECT * FROM ({FRIEND_RECOMMENDATIONS_SQL}) r
WHERE user_id IN ({", ".join(str(u) for u in LOOKUP_USER_IDS)})
"""


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_adjacency(read_table(spark, data_dir, "friend_lists"))


def friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten people-you-may-know per user, ranked by mutual friends."""
    return graph.recommend_friends(_adjacency(spark, data_dir), n=10)


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutual-friend count of every user and non-friend candidate."""
    return graph.mutual_friend_counts(_adjacency(spark, data_dir))


def adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One directed edge per adjacency-list entry."""
    return graph.adjacency_to_edges(_adjacency(spark, data_dir))


def co_friend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of different entries in the same adjacency row."""
    return graph.co_friend_pairs(_adjacency(spark, data_dir))


def recommendation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations of a fixed list of users; absent users give no row."""
    recs = friend_recommendations(spark, data_dir)
    return recs.where(F.col("user_id").isin(LOOKUP_USER_IDS))


def write_friend_recommendations(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Job: compute the recommendations and write them as ordered text lines."""
    graph.write_recommendations(friend_recommendations(spark, data_dir), out_dir)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence score of every user, high for users whom other influential users list as friends."""
    adjacency = _adjacency(spark, data_dir)
    edges = graph.adjacency_to_edges(adjacency)
    users = read_table(spark, data_dir, "friend_lists").select("user_id").union(edges.select("friend_id"))
    return graph.influence(edges, users)
