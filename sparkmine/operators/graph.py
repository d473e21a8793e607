"""People-you-may-know over adjacency lists.

Input everywhere is the parsed adjacency ``user_id, friend_ids array<bigint>``
(see ``sources.text_tables.read_adjacency``); a user may have several rows.

Plan shape (friend recommendation):

1. explode the lists once into directed entries ``(via, friend)``;
2. self-join the entries on ``via`` -- every ordered pair of different friends
   of one user is one mutual-friend witness.  The join is hash-partitioned on
   ``via``; a hub whose list is a large share of all entries is split by AQE's
   skew-join handling instead of landing in one task;
3. count witnesses per ``(user, candidate)`` with map-side partial aggregation;
4. drop candidates already in the user's own lists (anti-join on the pair) and
   users without a row of their own (semi-join);
5. rank with ``row_number() <= n`` per user, which Spark plans as a
   per-partition group limit before the shuffle, so at most ``n`` rows per user
   and map task cross the network.
"""

from __future__ import annotations

import functools
import operator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.session import materialize

# Rows whose list is longer than this are cut into blocks of positions that are
# paired in separate tasks (co_friend_pairs); shorter rows pair in place.
PAIR_BLOCK = 512


def adjacency_to_edges(adj: DataFrame) -> DataFrame:
    """One directed edge per list entry; no symmetrizing or de-duplication."""
    return adj.select("user_id", F.explode("friend_ids").alias("friend_id"))


def co_friend_pairs(adj: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Ordered pairs of different entries of one adjacency row.

    ``via_id`` is the row's user, ``user_id`` the entry at position i and
    ``candidate_id`` the entry at position j, i != j.  A row of d entries yields
    up to d(d-1) rows.  Long rows are cut into blocks of ``block`` first
    positions and redistributed, so one huge list is paired by many tasks.
    """
    rows = adj.select(F.col("user_id").alias("via_id"), "friend_ids",
                      F.size("friend_ids").alias("d"))
    small = rows.where(F.col("d") <= block).withColumn("blk", F.lit(0))
    big = (rows.where(F.col("d") > block)
           .withColumn("blk", F.explode(F.sequence(F.lit(0), F.floor((F.col("d") - 1) / block).cast("int"))))
           .repartition("via_id", "blk"))
    out = []
    for part in (small, big):
        left = part.select("via_id", "friend_ids", "blk",
                           F.posexplode(F.slice("friend_ids", F.col("blk") * block + 1, F.lit(block)))
                           .alias("io", "user_id"))
        pairs = (left.select("via_id", "user_id", (F.col("blk") * block + F.col("io")).alias("i"),
                             F.posexplode("friend_ids").alias("j", "candidate_id"))
                 .where((F.col("i") != F.col("j")) & (F.col("user_id") != F.col("candidate_id"))))
        out.append(pairs.select("via_id", "user_id", "candidate_id"))
    return out[0].unionByName(out[1])


def mutual_friend_counts(adj: DataFrame) -> DataFrame:
    """``user_id, candidate_id, mutual_friends`` for candidates not yet friends.

    mutual(a, b) counts ordered entry pairs (a, b), a != b, over all entries of
    each user (all rows of the user together; repeated entries count again).
    Only users with a row of their own appear, and b is never among a's entries.
    """
    edges = adjacency_to_edges(adj).select(F.col("user_id").alias("via"), F.col("friend_id").alias("f"))
    left = edges.select("via", F.col("f").alias("user_id"))
    right = edges.select("via", F.col("f").alias("candidate_id"))
    counts = (left.join(right, "via")
              .where(F.col("user_id") != F.col("candidate_id"))
              .groupBy("user_id", "candidate_id")
              .agg(F.count(F.lit(1)).alias("mutual_friends")))
    own = adjacency_to_edges(adj).select("user_id", F.col("friend_id").alias("candidate_id")).distinct()
    users = adj.select("user_id").distinct()
    return (counts.join(own, ["user_id", "candidate_id"], "left_anti")
            .join(users, "user_id", "left_semi"))


def top_n_per_group(df: DataFrame, key: str, score: str, item: str, n: int = 10,
                    rank_col: str = "rank") -> DataFrame:
    """Best ``n`` rows per ``key`` by ``score`` descending, then ``item`` ascending."""
    w = Window.partitionBy(key).orderBy(F.col(score).desc(), F.col(item).asc())
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def recommend_friends(adj: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` non-friends per user by mutual friends.

    Columns ``user_id, rank, candidate_id, mutual_friends``; users without
    candidates are absent.
    """
    ranked = top_n_per_group(mutual_friend_counts(adj), "user_id", "mutual_friends", "candidate_id", n)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "candidate_id", "mutual_friends")


def recommendation_lines(recs: DataFrame) -> DataFrame:
    """One text line per user, ``user<TAB>id,id,...`` in rank order, ordered by user."""
    grouped = recs.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "candidate_id"))).alias("ranked"))
    line = F.concat_ws("\t", F.col("user_id").cast("string"),
                       F.array_join(F.transform("ranked", lambda s: s["candidate_id"].cast("string")), ","))
    return grouped.orderBy("user_id").select(line.alias("value"))


def write_recommendations(recs: DataFrame, path: str) -> None:
    """Write the recommendation text lines to ``path`` (a folder of text parts)."""
    recommendation_lines(recs).write.mode("errorifexists").text(path)


def influence(edges: DataFrame, nodes: DataFrame, follow: float = 0.85, precision: float = 1e-4, steps_at_once: int = 5,
              most_steps: int = 400) -> DataFrame:
    """Share of time that a random walk over ``edges`` (user_id, friend_id) spends at each of ``nodes`` (user_id): (user_id, score).

    The walk follows a link with the chance ``follow``, else, or where there is none, it starts anew at any node.  Repeated edges count once,
    and edges from a node to itself do not count.  Starting anew gives all nodes the same share, so it only scales the scores, and
    the walks that end are not tracked but made up for by scaling the sum to 1.  Ends when a step changes no score by more than
    ``precision`` of itself.  After every ``steps_at_once`` steps the scores go on from the mix of them that a step would change least.
    """
    links = materialize(edges.where("user_id <> friend_id").select("user_id", "friend_id").distinct(), "influence-links")
    n_links = links.groupBy("user_id").agg(F.count("*").alias("n_links"))
    start = materialize(nodes.distinct().join(n_links, "user_id", "left").withColumn("score_0", F.lit(1.0)), "influence-scores")
    names = [f"score_{i}" for i in range(steps_at_once + 1)]
    changes = [F.col(after) - F.col(before) for before, after in zip(names, names[1:])]
    for _ in range(0, most_steps, steps_at_once):
        moved = start
        for before, after in zip(names, names[1:]):
            shares = moved.where("n_links > 0").select("user_id", (F.col(before) / F.col("n_links")).alias("share"))
            given = links.join(shares, "user_id").groupBy(F.col("friend_id").alias("user_id")).agg(F.sum("share").alias("given"))
            moved = moved.join(given, "user_id", "left").withColumn(after, 1.0 + follow * F.coalesce("given", F.lit(0.0))).drop("given")
        scores = materialize(moved, "influence-scores")
        products = [F.sum(one * other) for one in changes for other in changes]
        total, change, *products = scores.agg(F.sum(names[-1]), F.max(F.abs(changes[-1]) / F.col(names[-1])), *products).first()
        if change is None or change <= precision:
            return scores.select("user_id", (F.col(names[-1]) / F.lit(total or 1.0)).alias("score"))
        weights = _least_change(np.array(products).reshape(steps_at_once, -1))
        mixed, last = scores.agg(F.sum(F.abs(_mix(weights, changes))), F.sum(F.abs(changes[-1]))).first()
        # A step changes a mix by the mix of the changes.  One that is no better than the last scores is not taken, so every step brings them closer.
        best = _mix(weights, [F.col(name) for name in names[1:]]) if mixed < last else F.col(names[-1])
        start = scores.select("user_id", "n_links", best.alias("score_0"))
    raise RuntimeError(f"scores not settled after {most_steps} steps")


def _least_change(products: np.ndarray) -> np.ndarray:
    """Weights, adding up to 1, of the shortest mix of some vectors, from the ``products`` of every two."""
    apart = products[:-1, :-1] - products[:-1, -1:] - products[-1:, :-1] + products[-1, -1]
    weights = np.linalg.lstsq(apart, products[-1, -1] - products[:-1, -1], rcond=1e-12)[0]
    return np.append(weights, 1 - weights.sum())


def _mix(weights: np.ndarray, columns: list[Column]) -> Column:
    return functools.reduce(operator.add, [F.lit(float(weight)) * column for weight, column in zip(weights, columns)])
