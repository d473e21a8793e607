"""Near-duplicate documents by SimHash fingerprints, matched by meeting in the middle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

SHINGLE_WORDS, HASH_SEED = 3, 42
COUNTED_AT_ONCE = 1 << 16
DISTANCE = 3
# Fingerprints that differ in three bits differ in two at most outside one of these parts, and one changed bit on either side bridges two.
PARTS = ((0, 22), (22, 43), (43, 64))
# Up to this size, all fingerprints of a variant are compared at once with those of many other variants.
SMALL_GROUP = 8


def text_fingerprint(text: str | None) -> int:
    """The SimHash of a text's three-word shingles: a bit is 1 if more than half of all shingle hashes have it.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.  A text of one or two words is a single
    shingle.  Null, and a text without words, has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(SHINGLE_WORDS))) if len(words) >= SHINGLE_WORDS else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at: at + COUNTED_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str) -> Column:
    """``text_fingerprint`` of a column, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(value.as_py()) for value in column], pa.int64())

    return fingerprints(F.col(text))


def variants(fingerprints: np.ndarray) -> np.ndarray:
    """One row per fingerprint: for each of ``PARTS`` left out, the rest as it is and with every single bit changed."""
    kept, changed = [], []
    for number, (low, high) in enumerate(PARTS):
        outside = (1 << 64) - (1 << high) + (1 << low) - 1
        # The bits left out name the part, so that variants of different parts do not meet.
        kept += [outside] * (65 - high + low)
        changed += [number + 1 << low | flip for flip in [0] + [1 << bit for bit in range(64) if outside >> bit & 1]]
    return fingerprints[:, None] & np.array(kept, np.uint64) ^ np.array(changed, np.uint64)


def close_links(group: np.ndarray, distance: int = DISTANCE) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between distinct fingerprints: at most one link each.

    Every fingerprint is compared only with those not reached yet, so that a dense group takes few rounds, however large it is.
    """
    while len(group) > 1:
        open_ends, group = [group[0]], group[1:]
        while open_ends and len(group):
            one = open_ends.pop()
            close = np.bitwise_count(group ^ one) <= distance
            reached, group = group[close], group[~close]
            yield from ((one, other) for other in reached)
            open_ends.extend(reached)


def group_links(variant: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Links between fingerprints with equal ``variant``, which comes in order; two rows, one link per column."""
    starts = np.flatnonzero(np.concatenate([[True], variant[1:] != variant[:-1]]))
    sizes = np.diff(np.append(starts, len(variant)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = []
    for step in range(1, SMALL_GROUP):
        a, b = fingerprints[:-step], fingerprints[step:]
        linked = (variant[:-step] == variant[step:]) & small[step:] & (np.bitwise_count(a ^ b) <= DISTANCE)
        found.append(np.stack([a[linked], b[linked]]))
    for group in np.flatnonzero(sizes > SMALL_GROUP):
        links = list(close_links(fingerprints[starts[group]: starts[group] + sizes[group]]))
        found.append(np.array(links, np.uint64).reshape(-1, 2).T)
    return np.concatenate(found, axis=1)


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprints`` (one long column) within ``DISTANCE`` bits of each other.

    Every fingerprint is dealt out under each of its ``variants``.  Two that are close share one, where they meet and are compared.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            keys = variants(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(own, keys.shape[1]).view(np.int64))],
                                             ["variant", "fingerprint"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b"]
        waiting = np.zeros((2, 0), np.uint64)
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).view(np.uint64) for column in batch.columns])
            rows = np.concatenate([waiting, rows], axis=1)
            if not rows.shape[1]:
                continue
            # The last group may go on in the next batch.
            last = np.argmax(rows[0] == rows[0, -1])
            done, waiting = rows[:, :last], rows[:, last:]
            if last:
                yield pa.RecordBatch.from_arrays([pa.array(end.view(np.int64)) for end in group_links(*done)], names)
        if waiting.shape[1]:
            yield pa.RecordBatch.from_arrays([pa.array(end.view(np.int64)) for end in group_links(*waiting)], names)

    dealt = fingerprints.mapInArrow(spread, "variant long, fingerprint long").repartition("variant")
    return dealt.sortWithinPartitions("variant").mapInArrow(meet, "a long, b long")


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents over links between fingerprints with at most ``DISTANCE`` differing bits: (key, fingerprint, component_id).

    Every row of ``docs`` gives one row; other columns play no part.  ``fingerprint`` has 16 hexadecimal digits, and ``component_id`` is
    the smallest key that can be reached.  Null and empty texts share a fingerprint and so are linked.  A row without a key keeps a null
    ``component_id`` and links nothing.

    Equal fingerprints are one row before any are compared, so copies, however many, cost nothing there.
    """
    marked = materialize(docs.select(F.col(key).cast("long").alias("id"), fingerprint(text).alias("fingerprint")), "fingerprints")
    distinct = materialize(marked.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    links = materialize(fingerprint_links(distinct.select("fingerprint")).distinct(), "fingerprint-links")
    edges = (links.join(distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("a_id")), "a")
             .join(distinct.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("b_id")), "b"))
    groups = connected_components(edges.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    named = distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component"))
    return marked.join(named, "fingerprint", "left").select(
        F.col("id").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))
