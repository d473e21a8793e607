"""Spelling variants: words one edit apart, found with an index of variable-length grams, and the common form behind each."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import materialize
from sparkmine.sources.tables import read_table

# A letter is left out of one in so many occurrences, which puts known misspellings next to the words they come from.
TYPING_ERRORS = 31
LEAST_LENGTH, LEAST_COUNT = 7, 2
# A run of letters; no shorter one can give a word that is long enough.
LETTERS = re.compile(f"[A-Za-zÀ-ÿ]{{{LEAST_LENGTH},}}")
COMMONER = 10
# Grams have 2 to 4 letters.  A gram is lengthened while it is commoner than one in ``GRAM_SHARE`` of all grams of its length.
SHORTEST_GRAM, LONGEST_GRAM, GRAM_SHARE = 2, 4, 20_000
WORD_END = "\0"
MASK = (1 << 64) - 1


def occurring_words(key: object, text: str | None) -> Counter:
    """How often each long lower-cased word stands in a text, each with the typing error that its document and spelling decide.

    The CRC-32 of ``key:word`` picks the occurrences, one in ``TYPING_ERRORS``, and the letter they lose.
    """
    lowered = (text or "").encode().lower().decode()
    found = Counter()
    for word, n in Counter(LETTERS.findall(lowered)).items():
        h = zlib.crc32(f"{key}:{word}".encode())
        if h % TYPING_ERRORS == 0:
            lost = h % len(word)
            word = word[:lost] + word[lost + 1:]
        found[word] += n
    return found


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Words of at least ``LEAST_LENGTH`` letters that occur ``LEAST_COUNT`` times or more: (word, n).  Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for one, content in zip(batch.column(0), batch.column(1)):
                total.update(occurring_words(one.as_py(), content.as_py()))
            words = [word for word in total if len(word) >= LEAST_LENGTH]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([total[w] for w in words], pa.int64())], ["word", "n"])

    counted = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def common_grams(words: DataFrame) -> set[str]:
    """The grams worth lengthening: at most ``GRAM_SHARE`` for each length, so the set stays small for any vocabulary."""
    padded = F.concat("word", F.lit(WORD_END))
    lengths = range(SHORTEST_GRAM, LONGEST_GRAM)
    grams = words.select(F.explode(F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.length(padded) - n + 1), lambda i, n=n: F.substring(padded, i, F.lit(n))) for n in lengths)))).alias("gram"))
    counts = materialize(grams.groupBy("gram").count(), "grams")
    totals = counts.groupBy(F.length("gram").alias("length")).agg(F.sum("count").alias("total"))
    common = counts.join(F.broadcast(totals), F.length("gram") == F.col("length")).where(F.col("count") * GRAM_SHARE > F.col("total"))
    return {row.gram for row in common.select("gram").toLocalIterator()}


def variable_grams(word: str, common: Collection[str]) -> list[str]:
    """The gram that starts at each letter: as short as possible, but longer than any beginning that is a common gram."""
    padded, grams = word + WORD_END, []
    for start in range(len(word)):
        end = start + SHORTEST_GRAM
        while end < len(padded) and end - start < LONGEST_GRAM and padded[start:end] in common:
            end += 1
        grams.append(padded[start:end])
    return grams


def edit_keys(word: str, common: Collection[str]) -> Iterator[tuple[int, bool, int]]:
    """For every place where an edit may strike, a key of the grams that it leaves alone: (place, whether a letter is put in, key).

    An edit affects the grams that reach its place; all that end before it or start after it are the same in both words.
    Which those are can be told from either word, so words that differ by one edit have the same key there, one as a word with a letter
    replaced or taken out, the other likewise or as a word with a letter put in.
    """
    grams = variable_grams(word, common)
    ending = [[] for _ in range(len(word) + 2)]
    for start, gram in enumerate(grams):
        ending[start + len(gram)].append(gram)
    after, running = [0], xxhash.xxh64()
    for gram in reversed(grams):
        running.update(gram + " ")
        after.append(running.intdigest())
    after.reverse()
    before = xxhash.xxh64()
    for place in range(len(word) + 1):
        for gram in ending[place]:
            before.update(gram + " ")
        left = before.intdigest() + place
        yield place, True, _signed(left * 0x9E3779B97F4A7C15 + after[place])
        if place < len(word):
            yield place, False, _signed(left * 0x9E3779B97F4A7C15 + after[place + 1])


def _signed(number: int) -> int:
    number &= MASK
    return number - (1 << 64) if number >> 63 else number


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair of ``words`` (word, n) one inserted, deleted or replaced letter apart: (word, n, near, near_n), each once.

    Words meet under the grams that an edit leaves alone, and are then compared letter by letter.  At most two letters besides the edited
    one are in no such gram, so only words that differ in three neighbouring letters at most ever meet, however large the vocabulary.
    """
    common = common_grams(words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(word, n, *entry) for word, n in zip(*(column.to_pylist() for column in batch.columns)) for entry in edit_keys(word, common)]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n", "place", "put_in", "key"])

    keyed = materialize(words.mapInArrow(keys, "word string, n long, place int, put_in boolean, key long"), "word-keys")
    met = keyed.where("NOT put_in").alias("l").join(keyed.alias("r"), "key")
    # The first letter that differs is the place of the edit, so a pair that meets more than once counts once.
    rest = F.when(F.col("r.put_in"), F.col("l.place") + 1).otherwise(F.col("l.place") + 2)
    same = ((F.col("l.place") == F.col("r.place"))
            & (F.substring("l.word", F.lit(1), F.col("l.place")) == F.substring("r.word", F.lit(1), F.col("l.place")))
            & (F.substring("l.word", F.col("l.place") + 1, F.lit(1)) != F.substring("r.word", F.col("l.place") + 1, F.lit(1)))
            & (F.substring("l.word", F.col("l.place") + 2, F.length("l.word")) == F.substring("r.word", rest, F.length("r.word"))))
    one, other = (F.struct(F.col(f"{side}.word").alias("word"), F.col(f"{side}.n").alias("n")) for side in "lr")
    # Replacements meet in both orders; a word with a letter more meets the shorter one only as the left.
    both = F.when(F.col("r.put_in"), F.array(F.struct(one.alias("a"), other.alias("b")), F.struct(other.alias("a"), one.alias("b")))).otherwise(
        F.array(F.struct(one.alias("a"), other.alias("b"))))
    return met.where(same).select(F.explode(both).alias("pair")).select(
        "pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def spelling_forms(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n), how many others are one edit away, and the form it is a variant of.

    Gives (word, form, root, n, n_near, form_n).  ``form`` is the commonest near word, of equals the first by code point, if it is at least
    ``COMMONER`` times as common, else null.  ``root`` follows the forms to the last.  Every step multiplies the
    count by ``COMMONER``, so 64-bit counts allow 18 steps at most, which five rounds of following pointers cover.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    commoner = -F.col("best.rank") >= COMMONER * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(commoner, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(commoner, -F.col("best.rank")).alias("form_n")), "word-forms")

    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(5):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            "word-roots")
        if roots.where("moved").isEmpty():
            break
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of all documents with their spelling variants."""
    return spelling_forms(materialize(word_counts(read_table(spark, data_dir, "documents")), "words"))
