"""Removal of repeated passages: every byte that lies in a 50-byte string which an earlier document holds too."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.hashing import BASE, BASE_INVERSE, Slice, mix, powers, slices
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

LENGTH = 50
ANCHOR = 24

SEGMENT = np.dtype([("anchor", "<u8"), ("window", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("n", "<i4")])
STRING = np.dtype([("string", "<u8"), ("doc", "<i8"), ("start", "<i4")])
RUN = np.dtype([("doc", "<i8"), ("start", "<i4"), ("n", "<i4"), ("open", "?")])
PACKED = "bucket int, entries binary"
RANGES = "doc long, found array<int>, open array<int>"


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return total


def _hashes(total: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every byte range; equal bytes have equal hashes wherever they stand."""
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, len(total))[starts])


def segments(texts: Slice, docs: np.ndarray) -> np.ndarray:
    """Cut the starts of all ``LENGTH``-byte strings into runs that have the same anchor.

    A string's anchor is the smallest hash of the ``ANCHOR``-byte pieces in it.
    It depends on the string alone, so equal strings meet under the same anchor.
    """
    n = len(texts.data)
    if n < LENGTH:
        return np.zeros(0, SEGMENT)
    total, at = _prefix_sums(texts.data), np.arange(n - ANCHOR + 1)
    low, width, span = _hashes(total, at, at + ANCHOR), 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: len(low) - (span - width)], low[span - width:])
    owner = np.repeat(np.arange(len(docs)), np.diff(texts.offsets))
    inside = owner[: len(low)] == owner[LENGTH - 1:]
    new = np.ones(len(low), bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1: len(low)] != owner[: len(low) - 1])
    starts = np.flatnonzero(new & inside)
    # A run ends where the next one or the last string of its text ends.
    stops = np.append(np.flatnonzero(new), len(low))
    stops = np.minimum(stops[np.searchsorted(stops, starts, "right")], texts.offsets[owner[starts] + 1] - LENGTH + 1)
    out = np.zeros(len(starts), SEGMENT)
    out["anchor"], out["window"] = low[starts], _hashes(total, starts, stops + LENGTH - 1)
    out["doc"], out["start"], out["n"] = docs[owner[starts]], starts - texts.offsets[owner[starts]], stops - starts
    return out


def _packed(entries: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Entries dealt out by their hashed keys, one row per bucket; each field's bytes stand together, so they compress."""
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    entries, bounds = entries[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(b, b"".join(entries[x:y][name].tobytes() for name in entries.dtype.names))
            for b, (x, y) in enumerate(zip(bounds[:-1], bounds[1:])) if y > x]
    return pa.record_batch([pa.array([b for b, _ in rows], pa.int32()), pa.array([p for _, p in rows], pa.binary())], ["bucket", "entries"])


def _unpacked(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    parts = []
    for packed in column.to_pylist():
        part, at = np.zeros(len(packed) // kind.itemsize, kind), 0
        for name in kind.names:
            part[name] = np.frombuffer(packed, kind[name], len(part), at)
            at += part[name].nbytes
        parts.append(part)
    return np.concatenate(parts)


def _runs(docs: np.ndarray, starts: np.ndarray, counts: np.ndarray | int, is_open: np.ndarray | bool) -> np.ndarray:
    out = np.zeros(len(docs), RUN)
    out["doc"], out["start"], out["n"], out["open"] = docs, starts, counts, is_open
    return out


def settle_segments(e: np.ndarray) -> np.ndarray:
    """Segments that an earlier document has word for word are found; those with a different one beside them stay open."""
    e = e[np.lexsort((e["doc"], e["window"], e["anchor"]))]
    new_anchor = np.append(True, e["anchor"][1:] != e["anchor"][:-1])
    new_window = new_anchor | np.append(True, e["window"][1:] != e["window"][:-1])
    anchor, first = np.cumsum(new_anchor) - 1, np.flatnonzero(new_window)[np.cumsum(new_window) - 1]
    begins = np.flatnonzero(new_anchor)
    several = (np.maximum.reduceat(e["doc"], begins) > np.minimum.reduceat(e["doc"], begins)) & (np.add.reduceat(new_window, begins, dtype=np.int64) > 1)
    found = e["doc"] > e["doc"][first]
    is_open = ~found & several[anchor]
    told = found | is_open
    return _runs(e["doc"][told], e["start"][told], e["n"][told], is_open[told])


def settle_strings(e: np.ndarray) -> np.ndarray:
    """Single strings that an earlier document holds too."""
    e = e[np.lexsort((e["doc"], e["string"]))]
    new = np.append(True, e["string"][1:] != e["string"][:-1])
    e = e[e["doc"] > e["doc"][np.flatnonzero(new)[np.cumsum(new) - 1]]]
    return _runs(e["doc"], e["start"], 1, False)


def ranges_by_document(group: pa.Table) -> pa.Table:
    """(start, count) pairs of found and of open string starts, one row per document."""
    runs = _unpacked(group["entries"], RUN)
    runs = runs[np.argsort(runs["doc"], kind="stable")]
    names, columns = np.unique(runs["doc"]), []
    for chosen in (runs[~runs["open"]], runs[runs["open"]]):
        bounds = np.append(np.searchsorted(chosen["doc"], names), len(chosen))
        columns.append(pa.ListArray.from_arrays(2 * bounds.astype(np.int32), np.stack([chosen["start"], chosen["n"]], axis=1).ravel()))
    return pa.table([pa.array(names, pa.int64()), *columns], ["doc", "found", "open"])


def repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``found`` to (``key``, text): (start, count) pairs of the byte strings that a document with a smaller key holds too.

    First, runs of strings are compared as a whole.  Where an
    anchor comes with different surroundings, as at both ends of a shared passage, the strings are compared one by one.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["doc"].to_numpy()
            for part in slices(batch["text"], 4 << 20):
                yield _packed(found := segments(part, names[part.first: part.first + len(part.offsets) - 1]), found["anchor"], buckets)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, ranges = batch["doc"].to_numpy(), batch["open"]
            pairs, bounds = ranges.flatten().to_numpy().reshape(-1, 2), np.append(0, np.cumsum(ranges.value_lengths())) // 2
            for part in slices(batch["text"]):
                n = len(part.offsets) - 1
                own = pairs[bounds[part.first]: bounds[part.first + n]]
                owner = np.repeat(np.arange(n), np.diff(bounds[part.first: part.first + n + 1]))
                owner, starts = np.repeat(owner, own[:, 1]), _spread(own[:, 0], own[:, 1])
                at = part.offsets[owner] + starts
                fits = at + LENGTH <= part.offsets[owner + 1]
                out = np.zeros(fits.sum(), STRING)
                out["string"] = _hashes(_prefix_sums(part.data), at[fits], at[fits] + LENGTH) if len(out) else 0
                out["doc"], out["start"] = names[part.first + owner[fits]], starts[fits]
                yield _packed(out, out["string"], buckets)

    def settled(entries: DataFrame, kind: np.dtype, settle: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Settle each bucket of entries, then bring together what was learned about each document."""
        def one(group: pa.Table) -> pa.Table:
            runs = settle(_unpacked(group["entries"], kind))
            return pa.Table.from_batches([_packed(runs, mix(runs["doc"].astype(np.uint64)), buckets)])

        return entries.groupBy("bucket").applyInArrow(one, PACKED).groupBy("bucket").applyInArrow(ranges_by_document, RANGES)

    whole = materialize(settled(texts.mapInArrow(cut, PACKED), SEGMENT, settle_segments), "segments")
    spread = texts.join(whole.where(F.size("open") > 0).select("doc", "open").hint("merge"), "doc").select("doc", "text", "open")
    rest = settled(spread.mapInArrow(single, PACKED), STRING, settle_strings)
    found = whole.select("doc", "found").union(rest.select("doc", "found")).groupBy("doc").agg(F.flatten(F.collect_list("found")).alias("found"))
    return docs.join(found.hint("merge"), F.col(key) == F.col("doc"), "left").drop("doc")


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``."""
    return np.repeat(starts - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())


def remove_ranges(text: bytes, pairs: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the bytes that the strings at ``pairs`` cover, how many these are, and in how many runs."""
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.minimum(pairs[:, 0], len(text)), 1)
    np.add.at(edges, np.minimum(pairs[:, 0] + pairs[:, 1] + LENGTH - 1, len(text)), -1)
    covered = np.cumsum(edges)[:-1] > 0
    runs = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~covered].tobytes(), int(covered.sum()), runs


def _kept(text: pa.Array, found: pa.Array) -> pa.Array:
    rows = []
    for t, pairs in zip(text, found):
        content = (t.as_py() or "").encode()
        pairs = pairs.values.to_numpy().reshape(-1, 2) if pairs.is_valid else np.zeros((0, 2), np.int32)
        kept, removed, runs = remove_ranges(content, pairs) if len(pairs) else (content, 0, 0)
        rows.append((len(content), removed, runs, kept))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                      ["n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "passages") -> DataFrame:
    """Add ``out`` to ``docs``: (n_bytes, n_removed, n_spans, kept), ``kept`` being the bytes that stay.

    Removed is every byte of a ``LENGTH``-byte string that also starts in a document
    with a smaller key.  A null text is an empty one; rows without a key stay whole
    and remove nothing.  Rows that share a key must have the same text and count as one document.
    """
    cut_out = F.arrow_udf(_kept, "n_bytes long, n_removed long, n_spans long, kept binary")
    found = repeated_strings(docs, key, text).withColumnRenamed("found", "_found")
    return found.withColumn(out, cut_out(F.col(text), F.col("_found"))).drop("_found")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it repeats earlier ones, and a digest of what stays."""
    cleaned = without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans",
                          F.sha2("passages.kept", 256).alias("kept_sha256"))
