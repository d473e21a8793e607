"""Toxicity: a factorization machine over hashed terms, which also weighs pairs of terms that occur together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.features import Features, count_features, fit_on_shards, held_out, labelled_sample
from sparkmine.llm.hashing import LETTERS_AND_DIGITS, Slice, slices, split_words
from sparkmine.sources.tables import read_table

BUCKETS = 1 << 18
FACTORS = 4
MAX_LABELLED = 30_000
STEM_BYTES = 5
LEAST_SEEN = 3
# A term marks toxic texts if its chi-square statistic is above this: by chance, 1 term in 10,000 is.
LEAST_CHI_SQUARE = 15
# Terms of at least this share of the examples take part even if they mark nothing.
FREQUENT = 0.1


def toxicity_terms(texts: Slice) -> Features:
    """The distinct lower-cased words and word beginnings of each text, hashed; every value is 1."""
    n_texts = len(texts.offsets) - 1
    words = split_words(texts, LETTERS_AND_DIGITS)
    owner = np.repeat(np.arange(n_texts), np.diff(words.bounds))
    beginning = np.zeros(len(owner), np.uint64)
    for k in range(STEM_BYTES):
        at = words.starts + k
        inside = at < words.ends
        letter = np.where(inside, LETTERS_AND_DIGITS[texts.data[np.minimum(at, len(texts.data) - 1)]], 0)
        beginning = beginning * np.uint64(257) + letter.astype(np.uint64)
    beginning = (beginning + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    found = count_features([words.hashes, beginning], [owner, owner], n_texts, BUCKETS)
    return found._replace(value=np.ones(len(found.index)))


def _raw_score(model: np.ndarray, terms: Features) -> tuple[np.ndarray, np.ndarray]:
    """Intercept, single weights and all pairwise products at once; also each text's factor sums."""
    rows = model[terms.index]
    sums = terms.sums(rows)
    squares = terms.sums((rows[:, 1:] ** 2).sum(1))
    return model[-1, 0] + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares), sums


def marking_terms(examples: Features, owner: np.ndarray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Which terms of at least ``LEAST_SEEN`` examples are more or less common in toxic texts than chance explains; ``owner`` is each feature's text."""
    share = labels.mean() if len(labels) else 0.0
    seen = np.bincount(examples.index, minlength=n_terms)
    toxic = np.bincount(examples.index, weights=labels[owner], minlength=n_terms)
    chi = (toxic - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    return (chi > LEAST_CHI_SQUARE) & (seen >= LEAST_SEEN)


def learned_terms(examples: Features, owner: np.ndarray, labels: np.ndarray, n_terms: int) -> np.ndarray:
    """Which terms take part: those that mark toxic texts, alone or in company of one that does, and all frequent ones.

    Pairs of frequent terms may be toxic though neither term marks anything.  Of the many rare words of a text, those that mark
    nothing would only let the model learn its examples by heart.
    """
    alone = marking_terms(examples, owner, labels, n_terms)
    beside = np.zeros(len(labels), bool)
    beside[owner[alone[examples.index]]] = True
    met = beside[owner]
    company = marking_terms(Features(examples.bounds, examples.index[met], examples.value[met]), (np.cumsum(beside) - 1)[owner[met]], labels[beside], n_terms)
    return alone | company | (np.bincount(examples.index, minlength=n_terms) >= max(LEAST_SEEN, FREQUENT * len(labels)))


def factorization_steps(model: np.ndarray, examples: Features, labels: np.ndarray, least_steps: int = 600,
                        rate: float = 0.1, shrink: float = 1e-3, batch: int = 32) -> np.ndarray:
    """Adaptive gradient steps on the log loss over small batches; the model's last row holds the intercept.

    Only ``learned_terms`` take part.  The rest keep weight 0, so an unknown word never moves a score.  The rarer class weighs as much
    as a quarter of the other.
    """
    model = model.astype(np.float64)
    n, positive = len(labels), labels.sum()
    if not 0 < positive < n:
        return model
    owner = np.repeat(np.arange(n), np.diff(examples.bounds))
    keep = learned_terms(examples, owner, labels, len(model))
    kept = keep[examples.index]
    bounds = np.concatenate([[0], np.cumsum(kept)])[examples.bounds]
    index = examples.index[kept]
    model[:-1][~keep[:-1]] = 0
    weight = np.where(labels == 1, max(1.0, 0.25 * (n - positive) / positive), 1.0)
    speed = np.full(model.shape, 1e-4)
    order = np.random.default_rng(7)
    for _ in range(max(3, -(-least_steps * batch // n))):
        for rows in np.array_split(order.permutation(n), max(1, n // batch)):
            sizes = bounds[rows + 1] - bounds[rows]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            at = index[np.repeat(bounds[rows] - starts[:-1], sizes) + np.arange(starts[-1])]
            part = Features(starts, at, np.ones(len(at)))
            score, sums = _raw_score(model, part)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]) * weight[rows] / len(rows)
            spread = np.repeat(error, sizes)[:, None]
            values = model[at]
            slope = np.repeat(sums, sizes, axis=0) - values
            slope[:, 0] = 1
            step = np.zeros_like(model)
            np.add.at(step, at, spread * slope)
            used = np.append(np.unique(at), len(model) - 1)
            step = step[used] + shrink / n * model[used]
            step[-1] = 0
            step[-1, 0] = error.sum()
            speed[used] += step ** 2
            model[used] -= rate * step / np.sqrt(speed[used])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic",
                 max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Learn the model from about ``max_labelled`` labelled rows of (``key``, text).

    Null labels and keys are left out.  Without rows of both classes the model knows nothing and scores near 0.5.
    """
    start = np.random.default_rng(1).normal(0, 0.01, (BUCKETS + 1, 1 + FACTORS))
    start[:, 0] = 0
    sample = labelled_sample(docs, labels, key, label, max_labelled)
    return fit_on_shards(sample, key, toxicity_terms, factorization_steps, start, rounds=2)


def toxicity_score(model: np.ndarray, text: str = "text") -> Column:
    """Score in 0 to 1 of each text, higher for toxic ones.  A null text scores as an empty one."""
    model = model.astype(np.float32)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(column):
            found = toxicity_terms(part)
            known = model[found.index].any(axis=1)
            bounds = np.concatenate([[0], np.cumsum(known)])[found.bounds]
            out.append(_raw_score(model, Features(bounds, found.index[known], found.value[known]))[0])
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out), -30, 30))))

    return score(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out("doc_id", 3, 1)
    model = fit_toxicity(docs.where(~apart), read_table(spark, data_dir, "labels").where(~apart))
    return (docs.select("doc_id", apart.alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
