"""Quality classifier: logistic regression over hashed word n-grams, fitted with follow-the-regularised-leader steps."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.features import Features, count_features, fit_on_shards, held_out, labelled_sample
from sparkmine.llm.hashing import Slice, byte_table, mix, slices, split_words
from sparkmine.sources.tables import read_table

BUCKETS = 1 << 18
MAX_LABELLED = 20_000

# Words by their look: capitals, small letters and digits become A, a and 0; other characters stay as they are.
SHAPES = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
SHAPES[[*range(97, 123), *range(128, 256)]] = ord("a")
SHAPES[65:91] = ord("A")
SHAPES[48:58] = ord("0")
SAME = np.arange(256, dtype=np.uint8)


def _runs_collapsed(texts: Slice) -> Slice:
    """The texts as word shapes in which a repeated character stands once, so ``Hello`` reads ``Aa``."""
    data = SHAPES[texts.data]
    keep = np.ones(len(data), bool)
    keep[1:] = data[1:] != data[:-1]
    keep[texts.offsets[:-1][texts.offsets[:-1] < len(data)]] = True
    return Slice(texts.first, data[keep], np.concatenate([[0], np.cumsum(keep)])[texts.offsets])


def quality_features(texts: Slice) -> Features:
    """Hashed 1- and 2-grams of words and 1- to 3-grams of word shapes, plus whether words repeat the one before.

    Values are damped counts scaled to unit length, so long texts weigh no more than short ones.
    """
    n_texts = len(texts.offsets) - 1
    hashes, owners = [], []
    for kind, (source, table, longest) in enumerate(((texts, byte_table(b"\x20\x09\x0a\x0b\x0c\x0d"), 2),
                                                     (_runs_collapsed(texts), SAME, 3))):
        words = split_words(source, table)
        owner = np.repeat(np.arange(n_texts), np.diff(words.bounds))
        gram = np.full(len(owner), kind, np.uint64)
        for n in range(longest):
            if n >= len(owner):
                break
            gram = mix(gram[: len(owner) - n] * np.uint64(3) + words.hashes[n:])
            inside = owner[: len(owner) - n] == owner[n:]
            hashes.append(gram[inside])
            owners.append(owner[: len(owner) - n][inside])
        if kind == 0:
            again = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
            hashes.append(again.astype(np.uint64) + np.uint64(1))
            owners.append(owner[1:])
    counts = count_features(hashes, owners, n_texts, BUCKETS)
    value = np.log1p(counts.value)
    norm = np.sqrt(np.maximum(counts.sums(value ** 2), 1e-12))
    return counts._replace(value=value / np.repeat(norm, np.diff(counts.bounds)))


def ftrl(weights: np.ndarray, examples: Features, labels: np.ndarray, least_steps: int = 10_000, alpha: float = 0.5,
         beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Follow the regularised leader over the examples, one at a time; the last weight is the intercept.

    Every coordinate has its own step size, and coordinates with little evidence stay exactly 0.
    """
    z, n = np.zeros(len(weights)), np.zeros(len(weights))
    for _ in range(max(2, -(-least_steps // max(1, len(labels))))):
        for i, label in enumerate(labels):
            part = slice(examples.bounds[i], examples.bounds[i + 1])
            at = np.append(examples.index[part], len(weights) - 1)
            x = np.append(examples.value[part], 1.0)
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2))
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] = ni + g * g
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Learn the weights from about ``max_labelled`` labelled rows of (``key``, text).

    Null labels and keys are left out.  Without any labelled row all weights are 0, and every text scores 0.5.
    """
    sample = labelled_sample(docs, labels, key, label, max_labelled)
    return fit_on_shards(sample, key, quality_features, ftrl, np.zeros(BUCKETS + 1), rounds=1)


def quality_score(weights: np.ndarray, text: str = "text") -> Column:
    """Score in 0 to 1 of each text: the logistic of a sparse dot product.  A null text scores as an empty one."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(column):
            found = quality_features(part)
            out.append(found.sums(weights[found.index] * found.value) + weights[-1])
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))))

    return score(F.col(text))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 4, 2)
    weights = fit_quality(docs.where(~apart), read_table(spark, data_dir, "labels").where(~apart))
    return (docs.select("doc_id", apart.alias("held_out"), quality_score(weights).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
