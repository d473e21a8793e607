"""Benchmark decontamination: find passages of test items in training texts with an Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.hashing import LETTERS_AND_DIGITS, Slice, slices, split_words
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

WINDOW = 10
SEED = 5
# An automaton takes about 100 bytes of memory per byte of benchmark text.
PART_BYTES = 4 << 20

NORMAL = bytes(b or 32 for b in LETTERS_AND_DIGITS.tolist())
PASSAGES = pa.list_(pa.struct([("item", pa.string()), ("first_word", pa.int32()), ("last_word", pa.int32()),
                               ("start", pa.int32()), ("end", pa.int32())]))
FOUND = "n_words long, hits array<struct<item: string, first_word: int, last_word: int, start: int, end: int>>"


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _pattern(words: list[bytes]) -> str:
    return " " + b" ".join(words).decode("latin-1") + " "


def build_automaton(items: list[tuple[str | None, str]], window: int = WINDOW):
    """An automaton that finds every run of ``window`` item words, and its items' words.

    A run of ``window`` words holds one of the item's evenly spaced seeds of
    ``SEED`` words, so only seeds are stored; a match is then extended to both
    sides.  An item shorter than ``window`` is one pattern.
    """
    found, texts = defaultdict(list), []
    seed = min(SEED, window)
    for name, text in items:
        words = _words(text.encode())
        if not words:
            continue
        length, step = (len(words), 1) if len(words) < window else (seed, window - seed + 1)
        for at in range(0, len(words) - length + 1, step):
            found[_pattern(words[at: at + length])].append((len(texts), at))
        texts.append((name, words))
    automaton = ahocorasick.Automaton()
    for pattern, places in found.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, places))
    if found:
        automaton.make_automaton()
    return automaton, texts


def _matches(automaton, texts: list, words: list[bytes], window: int) -> list[tuple[str | None, int, int]]:
    """(item, first word, last word) of every longest run that ``words`` share with an item."""
    hits, ends = set(), None
    for end, (length, places) in automaton.iter(_pattern(words)) if texts else ():
        if ends is None:
            ends = np.cumsum([len(w) + 1 for w in words])
        last = int(np.searchsorted(ends, end))
        for number, at in places:
            name, item = texts[number]
            first, stop, left, right = last - length + 1, last + 1, at, at + length
            while first and left and words[first - 1] == item[left - 1]:
                first, left = first - 1, left - 1
            while stop < len(words) and right < len(item) and words[stop] == item[right]:
                stop, right = stop + 1, right + 1
            if stop - first >= min(window, len(item)):
                hits.add((name, first, stop - 1))
    return sorted(hits, key=lambda h: (h[1], h[2], h[0] or ""))


def _located(text: np.ndarray, hits: list) -> list[dict]:
    """Hits with their character offsets in the original text, end exclusive."""
    words = split_words(Slice(0, text, np.array([0, len(text)])), LETTERS_AND_DIGITS)
    chars = np.concatenate([[0], np.cumsum((text & 0xC0) != 0x80)])
    return [dict(item=name, first_word=first, last_word=last, start=int(chars[words.starts[first]]),
                 end=int(chars[words.ends[last]])) for name, first, last in hits]


def find_passages(items: list[tuple[str | None, str]], text: str = "text", window: int = WINDOW) -> Column:
    """Word count of each text and its passages shared with ``items``.

    A passage is given by its first and last word, counted from 0, and by
    character offsets of the original text.
    """
    built = {}

    @F.arrow_udf(FOUND)
    def scan(column: pa.Array) -> pa.Array:
        if not built:
            built["automaton"] = build_automaton(items, window)
        counts, found = [], []
        for part in slices(column):
            normal = part.data.tobytes().translate(NORMAL)
            for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
                words = normal[start:end].split()
                hits = _matches(*built["automaton"], words, window)
                counts.append(len(words))
                found.append(_located(part.data[start:end], hits) if hits else [])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(found, PASSAGES)], ["n_words", "hits"])

    return scan(F.col(text))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW,
                       part_bytes: int = PART_BYTES, out: str = "passages") -> DataFrame:
    """Add ``out``: each text's word count and the passages it shares with the items (item_id, text) of ``benchmark``.

    A passage is a run of at least ``window`` words of one item, or a whole
    shorter item.  Letter case, punctuation and spacing make no difference.  Texts that are
    null or empty have no words and no hits; items without words are never found; an
    item without an id marks words but has no name.  Rows are neither dropped nor
    joined, so repeated rows and any other columns stay as they are.  A
    benchmark above ``part_bytes`` is searched for in parts, one pass each.
    """
    parts, size = [[]], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if size > part_bytes:
            parts, size = [*parts, []], 0
        parts[-1].append(tuple(row))
        size += len(row.text)
    found = docs.withColumn(out, find_passages(parts[0], text, window))
    for part in parts[1:]:
        more = f"{out}_more"
        found = materialize(found, "benchmark-passages").withColumn(more, find_passages(part, text, window))
        found = found.withColumn(out, F.struct(F.col(f"{out}.n_words"), F.concat(f"{out}.hits", f"{more}.hits").alias("hits"))).drop(more)
    return found


def hit_words(hits: str) -> Column:
    """Number of different words that lie in any of the passages."""
    def add(seen: Column, hit: Column) -> Column:
        first = F.greatest(hit.first_word, seen.reach)
        return F.struct((seen.total + F.greatest(hit.last_word + 1 - first, F.lit(0))).cast("long").alias("total"),
                        F.greatest(seen.reach, hit.last_word + 1).alias("reach"))

    by_start = F.array_sort(F.transform(hits, lambda h: F.struct(h.first_word, h.last_word)))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(by_start, start, add, lambda seen: seen.total)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("passages.hits", lambda h: h.item), F.isnotnull)))
    return (found.select("doc_id", F.col("passages.n_words"), hit_words("passages.hits").alias("n_hit"),
                         items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
