"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.features import held_out
from sparkmine.llm.hashing import Slice, mix, slices
from sparkmine.sources.tables import read_table

COUNTED_AT_ONCE = 1 << 22
DIMENSIONS = 1024
MAX_PER_LANGUAGE = 5_000
UNKNOWN = "und"
SLICE_BYTES = 1 << 19


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point the number of its lower-case letter; 0 for what is no letter."""
    table = np.zeros(0x110000, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


@lru_cache(maxsize=100_000)
def _letter_vector(letter: int, shift: int) -> np.ndarray:
    """The random +1/-1 vector of a letter, rotated by its place in the n-gram.  Number 0 is the space between words."""
    random = np.random.default_rng(letter).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1
    return np.roll(random, shift)


@lru_cache(maxsize=50_000)
def _trigram_vector(code: int) -> np.ndarray:
    """Bind three letters: the product of their vectors, each rotated by its place."""
    return (_letter_vector(code >> 42, 2) * _letter_vector(code >> 21 & 0x1FFFFF, 1)
            * _letter_vector(code & 0x1FFFFF, 0))


def profiles(texts: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Bundle the letter trigrams of each text into one vector of unit length; also whether it has any letter.

    Everything between two words counts as one space, so punctuation and digits play no part.
    """
    n_texts = len(texts.offsets) - 1
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])[texts.offsets]
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = letter_table()[codes]
    owner = np.repeat(np.arange(n_texts), np.diff(chars))
    has_letter = np.bincount(owner, weights=letters > 0, minlength=n_texts) > 0
    keep = letters > 0
    keep[1:] |= (letters[:-1] > 0) & (owner[1:] == owner[:-1])
    # Each text begins and ends with a space of its own.
    letters, owner = letters[keep], owner[keep]
    edge = np.searchsorted(owner, np.arange(n_texts))
    letters, owner = np.insert(letters, edge, 0), np.insert(owner, edge, np.arange(n_texts))
    inside = owner[2:] == owner[:-2]
    grams = (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[inside]
    known, which = np.unique(grams, return_inverse=True)
    bundled = np.zeros((n_texts, DIMENSIONS), np.float32)
    owner = owner[2:][inside]
    # Many short texts have many different trigrams, so their table of counts is made in parts.
    step = max(64, COUNTED_AT_ONCE // max(n_texts, 1))
    if step < len(known):
        order = np.argsort(which, kind="stable")
        owner, which = owner[order], which[order]
    for first in range(0, len(known), step):
        codes = known[first: first + step]
        own = slice(*np.searchsorted(which, [first, first + step])) if step < len(known) else slice(None)
        counts = np.bincount(owner[own] * len(codes) + which[own] - first, minlength=n_texts * len(codes)).reshape(n_texts, -1)
        bundled += counts.astype(np.float32) @ np.array([_trigram_vector(int(code)) for code in codes], np.float32)
    return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9), has_letter


def fit_languages(docs: DataFrame, key: str = "doc_id", max_per_language: int = MAX_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """One prototype vector per language: the bundled profiles of about ``max_per_language`` of its texts.

    Rows without text, key or language teach nothing.
    """
    taught = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col(key).isNotNull())
    sizes = taught.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, max_per_language / row["count"]))])
    draw = F.pmod(F.xxhash64(key, F.lit("language")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = taught.where(draw < share[F.col("lang")]) if sizes else taught

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), object)
            for part in slices(batch["text"], SLICE_BYTES):
                vectors, has_letter = profiles(part)
                own = languages[part.first: part.first + len(vectors)]
                for language in set(own[has_letter]):
                    sums[language] = sums.get(language, 0) + vectors[own == language].sum(0).astype(np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                              ["lang", "vector"])

    prototypes: dict[str, np.ndarray] = {}
    for row in sample.select("lang", "text").mapInArrow(bundle, "lang string, vector binary").toLocalIterator():
        prototypes[row.lang] = prototypes.get(row.lang, 0) + np.frombuffer(row.vector)
    return dict(sorted(prototypes.items()))


def language_of(prototypes: dict[str, np.ndarray], text: str = "text") -> Column:
    """The language whose prototype is nearest to each text by cosine, and that cosine from 0 to 1.

    A null text, one without letters, and every text if no language was learned, is ``und`` with score 0.  Equal scores go to the language that sorts first.
    """
    names = list(prototypes)
    known = np.array([prototypes[name] for name in names]).reshape(len(names), DIMENSIONS)
    known = (known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    @F.arrow_udf("lang string, score double")
    def nearest(column: pa.Array) -> pa.Array:
        languages, scores = [], []
        for part in slices(column, SLICE_BYTES):
            vectors, has_letter = profiles(part)
            if not names:
                has_letter = np.zeros(len(vectors), bool)
            cosine = vectors @ known.T if names else np.zeros((len(vectors), 1))
            best = cosine.argmax(1)
            languages += [names[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
            scores.append(np.where(has_letter, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate([[], *scores]))],
                                          ["lang", "score"])

    return nearest(F.col(text))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    apart = held_out("doc_id", 4, 2)
    found = docs.select("doc_id", apart.alias("held_out"), language_of(fit_languages(docs.where(~apart))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
