"""Ranked lexical search: the best documents for each query text, exact, by descending a tree of queries and one of documents together."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.hashing import LETTERS_AND_DIGITS, slices, split_words
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

BEST = 50
# A node of either tree has so many children; the leaves are single queries and documents.
FAN, HEIGHT = 8, 2
# Documents keep only terms whose hash falls on a query term's bit, a filter of fixed size however many queries there are.
FILTER_BITS = 1 << 22
# Queries are searched for in blocks of about so many terms, and documents are compared in pieces of so many table cells.
BLOCK_TERMS, CELLS = 100_000, 1 << 23
# One in so many documents is searched first, which gives every query a score that its best documents reach at least.
SAMPLE = 64


def term_counts(text: str, wanted: np.ndarray | None = None) -> Column:
    """Number of terms of each text, and its distinct terms, as hashes, with their counts; only those in the ``wanted`` bits, if given."""

    @F.arrow_udf("n long, terms array<long>, counts array<int>")
    def count(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            words = split_words(part, LETTERS_AND_DIGITS)
            sizes = np.diff(words.bounds)
            owner, hashes = np.repeat(np.arange(len(sizes)), sizes), words.hashes
            if wanted is not None:
                kept = wanted[(hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)]
                owner, hashes = owner[kept], hashes[kept]
            order = np.lexsort((hashes, owner))
            owner, hashes = owner[order], hashes[order]
            new = np.flatnonzero(np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[:len(hashes)])
            bounds = np.searchsorted(owner[new], np.arange(len(sizes) + 1)).astype(np.int32)
            counts = np.diff(np.append(new, len(hashes))).astype(np.int32)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes), pa.ListArray.from_arrays(bounds, hashes[new].view(np.int64)), pa.ListArray.from_arrays(bounds, counts)],
                ["n", "terms", "counts"]))
        return pa.concat_arrays(parts)

    return count(F.col(text))


class QueryTree:
    """Queries as sets of weighted terms; a node stands for up to ``FAN`` times as many queries as its children and has all their terms.

    ``held`` has the best documents met so far for each query, and ``floors`` the score that another one has to reach.
    """

    def __init__(self, terms: list[list[int]], weights: list[list[int]], floors: list[int], best: int):
        all_terms = np.concatenate([np.array(own, np.int64) for own in terms])
        self.terms, first = np.unique(all_terms, return_index=True)
        self.weights = np.concatenate([np.array(own, np.float64) for own in weights])[first]
        leaves = [np.searchsorted(self.terms, np.unique(own)) for own in terms]
        # Queries with the same commonest terms, such as those of one language, stand together.
        self.order = sorted(range(len(leaves)), key=lambda i: sorted(zip(self.weights[leaves[i]], leaves[i])))
        self.levels = [[leaves[i] for i in self.order]]
        for _ in range(HEIGHT):
            below = self.levels[-1]
            self.levels.append([functools.reduce(np.union1d, below[i: i + FAN]) for i in range(0, len(below), FAN)])
        self.best = best
        self.floors = np.array(floors, np.float64)[self.order]
        self.held = [(np.zeros(0), np.zeros(0, np.int64)) for _ in leaves]
        self.compared = 0

    def search(self, ids: np.ndarray, impacts: np.ndarray) -> None:
        """Compare all queries with documents, one row of ``impacts`` each; both trees are descended together.

        The largest impact of each term among a node's documents, times its weight, added up over the terms of a node's queries, is at least
        the score of every such pair.  Where it is below the floors of all these queries, none of the pairs is looked at.  Scores are whole numbers
        below 2**53, which doubles add up without rounding.
        """
        tops = [impacts]
        for _ in range(HEIGHT):
            tops.append(tops[-1].reshape(-1, FAN, impacts.shape[1]).max(axis=1))

        for root in range(len(self.levels[HEIGHT])):
            self.descend(HEIGHT, root, np.arange(len(tops[HEIGHT])), ids, tops)

    def descend(self, height: int, node: int, docs: np.ndarray, ids: np.ndarray, tops: list[np.ndarray]) -> None:
        """Compare one node of queries with the nodes ``docs`` of documents, and the children of those that pass with each other."""
        terms = self.levels[height][node]
        bound = tops[height][docs[:, None], terms] @ self.weights[terms]
        span = FAN ** height
        alive = (bound > 0) & (bound >= self.floors[node * span: (node + 1) * span].min())
        docs = docs[alive]
        if not height:
            self.compared += len(docs)
            self.offer(node, ids[docs], bound[alive])
        elif len(docs):
            children = (docs[:, None] * FAN + np.arange(FAN)).ravel()
            for child in range(node * FAN, min((node + 1) * FAN, len(self.levels[height - 1]))):
                self.descend(height - 1, child, children, ids, tops)

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        scores, ids = np.concatenate([self.held[query][0], scores]), np.concatenate([self.held[query][1], ids])
        order = np.lexsort((ids, -scores))[:self.best]
        self.held[query] = scores[order], ids[order]
        if len(order) == self.best:
            self.floors[query] = max(self.floors[query], scores[order[-1]])


def document_impacts(tree: QueryTree, lengths: np.ndarray, terms: pa.ListArray, counts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row numbers of documents that hold a query term, and a table of each such term's impact in them.

    Documents with the same most frequent term, and among these such of like length, stand together, so that the nodes above them bound them closely.
    """
    owner = np.repeat(np.arange(len(lengths)), np.diff(terms.offsets.to_numpy()))
    term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
    column = np.minimum(np.searchsorted(tree.terms, term), len(tree.terms) - 1)
    known = tree.terms[column] == term
    owner, column, tf = owner[known], column[known], tf[known].astype(np.int64)
    most = np.full(len(lengths), -1)
    order = np.lexsort((tf, owner))
    most[owner[order]] = column[order]
    rows = np.lexsort((lengths, most))
    rows = rows[most[rows] >= 0]
    place = np.zeros(len(lengths), np.int64)
    place[rows] = np.arange(len(rows))
    # Impacts are below 2**24, so that single precision holds them exactly.  Empty rows fill up the last node.
    table = np.zeros((-(-len(rows) // FAN ** HEIGHT) * FAN ** HEIGHT, len(tree.terms)), np.float32)
    table[place[owner], column] = 1_000_000_000 * tf // (1000 * tf + 20 * lengths[owner])
    return rows, table


def search_block(vectors: DataFrame, queries: list, best: int) -> DataFrame:
    """The best of ``vectors`` (doc, length, terms, counts) for each of ``queries`` (query, terms, weights, floor), found in every partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        tree = QueryTree([q.terms for q in queries], [q.weights for q in queries], [q.floor for q in queries], best)
        size = max(FAN ** HEIGHT, CELLS // len(tree.terms))
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                ids, lengths, terms, counts = batch.slice(first, size).columns
                rows, impacts = document_impacts(tree, lengths.to_numpy(), terms, counts)
                tree.search(ids.to_numpy()[rows], impacts)
        for (scores, ids), query in zip(tree.held, tree.order):
            yield pa.RecordBatch.from_arrays([pa.array([queries[query].query] * len(ids), pa.string()), pa.array(ids), pa.array(scores.astype(np.int64))],
                                             ["query", "doc", "score"])

    return vectors.mapInArrow(search, "query string, doc long, score long")


def ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def best_documents(docs: DataFrame, queries: DataFrame, key: str = "doc_id", query_key: str = "item_id", text: str = "text",
                   best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for each query: (query_key, rank, key, score), equal scores by ascending key.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z as a-z.  A document scores, for every distinct term of the query, the
    term's rarity times a share that grows with its count and shrinks with the document's length.  Documents that share no term with a query are not
    ranked for it.  Null and empty texts have no terms.  Rows without a key take no part; documents that share one are ranked each, and
    queries that share one are a single query.  Other columns play no part.
    """
    texts = queries.where(F.col(query_key).isNotNull()).select(F.col(query_key).cast("string").alias("query"), term_counts(text).alias("t"))
    asked = materialize(texts.select("query", F.explode("t.terms").alias("term")).distinct(), "query-terms")
    bit = F.col("term").bitwiseAND(FILTER_BITS - 1)
    wanted = np.zeros(FILTER_BITS, bool)
    wanted[[row.bit for row in asked.select(bit.alias("bit")).distinct().toLocalIterator()]] = True

    counted = materialize(docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), term_counts(text, wanted).alias("t"))
                          .select("doc", "t.*").where("n > 0"), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = materialize(asked.join(holding, "term").groupBy("query").agg(
        F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights")), "weighted-queries")
    length = F.expr(f"50 + int((50 * cast(n as decimal(19,0)) * {n_docs}) div {max(n_terms, 1)})").cast("long")
    vectors = counted.select("doc", length.alias("length"), "terms", "counts")

    n_blocks = math.ceil((weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS)
    found = []
    for block in range(n_blocks):
        own = weighted.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == block)
        first = search_block(vectors.where(F.pmod(F.xxhash64("doc"), F.lit(SAMPLE)) == 0),
                             own.withColumn("floor", F.lit(0)).collect(), best)
        floors = ranked(first, best).where(F.col("rank") == best).select("query", F.col("score").alias("floor"))
        known = own.join(floors, "query", "left").withColumn("floor", F.coalesce("floor", F.lit(0)))
        found.append(search_block(vectors, known.collect(), best))
    if not found:
        found = [weighted.select("query", F.lit(0).cast("long").alias("doc"), F.lit(0).cast("long").alias("score")).limit(0)]
    return ranked(functools.reduce(DataFrame.union, found), best).select(F.col("query").cast(queries.schema[query_key].dataType).alias(query_key), "rank", F.col("doc").alias(key), "score")


def documents_for_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
