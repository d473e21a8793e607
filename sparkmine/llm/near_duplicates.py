"""Near-duplicate documents: fast similarity sketches, banding, and exact comparison of shingle sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.llm.hashing import SPACE_SEPARATED, Slice, mix, ngrams, slices, split_words
from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

SHINGLE_WORDS = 5
# Sets that are just alike enough share all ROWS coordinates of no band with a probability of at most MISSED.
ROWS, MISSED = 5, 1e-6
BLOCK_ROWS, BLOCK_SHINGLES = 64, 400_000


def bands_for(percent: int) -> int:
    """How many bands it takes to miss sets alike to ``percent`` as rarely as ``MISSED`` says: 24 for 85, 35 for 80."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** ROWS))


def shingle_sets(texts: Slice, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text in ascending order, and where each text's set begins."""
    grams, bounds = ngrams(split_words(texts, SPACE_SEPARATED), words)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def fast_similarity_sketch(shingles: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates per set; two sets agree in each with probability equal to their Jaccard similarity.

    In round ``i`` every shingle falls into a hashed bin, and a bin keeps the
    smallest (round, hash) it has seen.  Sets whose bins are all filled are done.
    From round ``size`` on, all shingles go to bin ``i - size``, so that after at most ``2 * size`` rounds no bin is empty.
    """
    n_sets = len(bounds) - 1
    empty = np.uint64(2 ** 64 - 1)
    sketch = np.full(n_sets * size, empty)
    owner = np.repeat(np.arange(n_sets), np.diff(bounds))
    open_sets = np.diff(bounds) > 0
    for i in range(2 * size):
        active = open_sets[owner]
        if not active.any():
            break
        own = owner[active]
        h = mix(shingles[active] + np.uint64((i + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        bins = (h >> np.uint64(32)) % np.uint64(size) if i < size else np.uint64(i - size)
        np.minimum.at(sketch, own * size + bins.astype(np.int64), np.uint64(i << 32) | (h & np.uint64(0xFFFFFFFF)))
        open_sets &= (sketch.reshape(n_sets, size) == empty).any(1)
    return sketch.reshape(n_sets, size)


def _band_keys(sketch: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(sketch), sketch.shape[1] // ROWS), np.uint64)
    for row in range(ROWS):
        keys = mix(keys + sketch[:, row::ROWS] + np.uint64(row + 1))
    return keys


def sketched(text: str, n_bands: int) -> Column:
    """Per text: the size of its shingle set, two hashes that identify the set, and one key per band."""

    @F.arrow_udf("n_shingles long, set_a long, set_b long, bands array<long>")
    def sketch(column: pa.Array) -> pa.Array:
        parts = []
        for part in slices(column):
            shingles, bounds = shingle_sets(part)
            totals = [np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            a, b = (t[bounds[1:]] - t[bounds[:-1]] for t in totals)
            keys = _band_keys(fast_similarity_sketch(shingles, bounds, n_bands * ROWS)).view(np.int64)
            bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * n_bands, keys.ravel())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.diff(bounds)), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), bands],
                ["n_shingles", "set_a", "set_b", "bands"]))
        return pa.concat_arrays(parts)

    return sketch(F.col(text))


def shingles_of(text: str = "text") -> Column:
    """The shingle set of each text as the bytes of sorted 64-bit numbers."""

    @F.arrow_udf("binary")
    def sets(column: pa.Array) -> pa.Array:
        out = []
        for part in slices(column):
            shingles, bounds = shingle_sets(part)
            out += [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.array(out, pa.binary())

    return sets(F.col(text))


def alike_pairs(ids: np.ndarray, left: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between sets of the ``left`` rows and all others: at most one link per set.

    Each set is compared with all that follow by counting shared shingles in one
    inverted list; sets that are already connected are not linked again.
    """
    sizes = np.array([len(s) for s in sets])
    everything, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    number = np.unique(everything, return_inverse=True)[1]
    order = np.argsort(number, kind="stable")
    holders, first = holder[order], np.searchsorted(number[order], np.arange(number.max() + 2))
    begins = np.concatenate([[0], np.cumsum(sizes)])
    root = np.arange(len(sets))
    for i in np.flatnonzero(left):
        own = number[begins[i]: begins[i + 1]]
        runs = first[own + 1] - first[own]
        at = np.repeat(first[own] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        shared = np.bincount(holders[at], minlength=len(sets))
        linked = 100 * shared >= percent * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(linked & (root != root[i])):
            if root[j] != root[i]:
                yield int(ids[i]), int(ids[j])
                root[root == root[j]] = root[i]


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike to ``percent``: (key, n_shingles, component_id, kept).

    Every row of ``docs`` gives one row.  ``component_id`` is the smallest key that can be reached over
    links, and the document with that key is kept.  Texts without words are linked with nothing, and so are rows without
    a key, which are kept.  Rows that share a key count as one document.

    Equal sets are reduced to one representative first.  Representatives that
    share a band form candidate clusters; inside these all full sets are
    compared, in blocks, so that neither a task nor the driver ever gets a whole large cluster.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    marked = materialize(rows.select("id", sketched("text", bands_for(percent)).alias("s")).select("id", "s.*"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = materialize(marked.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set)
                          .agg(F.min("id").alias("first_id"), F.first("bands").alias("bands")), "classes")

    bands = classes.select("first_id", F.posexplode("bands").alias("band", "band_key"))
    shared = bands.groupBy("band", "band_key").agg(F.min("first_id").alias("b"), F.max("first_id").alias("most")).where("b < most")
    candidates = bands.join(shared, ["band", "band_key"]).select(F.col("first_id").alias("a"), "b")
    clusters = connected_components(candidates)

    members = materialize(clusters.join(classes.select(F.col("first_id").alias("node"), "n_shingles"), "node"), "members")
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n_blocks"))
    # The members grow with the corpus, so this join shuffles at every size.
    texts = rows.join(members.select(F.col("node").alias("id"), "component").hint("merge"), "id").dropDuplicates(["id"])
    sets = (texts.join(blocks, "component")
            .select("id", "component", "n_blocks", F.pmod(F.xxhash64("id"), "n_blocks").cast("int").alias("block"), "text")
            .select("id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"),
                    shingles_of().alias("shingles"))
            .select("id", "shingles", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        held = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        left = (group["block"] == group["low"]).to_numpy()
        return pd.DataFrame(alike_pairs(group["id"].to_numpy(), left, held, percent), columns=["a", "b"], dtype="int64")

    links = sets.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")
    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    named = classes.select(*same_set, "first_id").join(found, "first_id", "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return marked.join(named, same_set, "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
