"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.session import materialize


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to: (node, component).

    Each round points every node to its smallest neighbour, follows the pointers
    one step further, and replaces nodes by what they point to.  Edges inside one
    group vanish, so the graph shrinks quickly, also for stars and chains.  All
    steps are joins and partial aggregates; every round ends in a written table,
    from which lost work is resumed.
    """
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    labels = None
    for _ in range(max_rounds):
        if edges.isEmpty():
            break
        nodes = edges.select("a", "b").union(edges.select("b", "b"))
        first = materialize(nodes.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")), "pointers")
        onward = first.select(F.col("node").alias("to"), F.col("to").alias("next"))
        pointers = materialize(first.join(onward, "to").select("node", F.col("next").alias("to")), "pointers")
        target = pointers.select(F.col("node").alias("component"), "to")
        labels = pointers.select("node", F.col("to").alias("component")) if labels is None else materialize(
            labels.join(target, "component", "left").select("node", F.coalesce("to", "component").alias("component")), "labels")
        a_to = pointers.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        b_to = pointers.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        edges = materialize(edges.join(a_to, "a").join(b_to, "b").where("a_to <> b_to")
                            .select(F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b")).distinct(), "edges")
    else:
        raise RuntimeError(f"components not settled after {max_rounds} rounds")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
