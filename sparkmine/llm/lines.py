"""Line deduplication: drop lines that repeat, word for word or nearly, anywhere in the corpus."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.llm.components import connected_components
from sparkmine.session import discard, materialize
from sparkmine.sources.tables import read_table

# Shorter lines, in words or characters, repeat only word for word: one changed word would be too much of them.
LEAST_WORDS, LEAST_LENGTH = 5, 10
SIMILARITY = 0.8
# Lines meet under two, and some then under three, of so many of their longest words.  Up to 19 words that finds every pair of similar lines.
# Of longer ones with a fifth of their words edited, 7 in 1,000 have fewer than two of the first five in common and 2 in 100 fewer than three of
# all six; with fewer edits it is far less.
LONGEST = 6
# One character for each word, by hash.
LETTERS = [chr(0x100 + i) for i in range(1024)]
SEPARATORS = r"[\x00-\x60\x7B-\x7F]+"
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so each of their characters counts as one.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"


def line_words(line: Column) -> Column:
    """Words of a lower-case line; digits, punctuation and spacing make no difference."""
    return F.array_remove(F.split(line, SEPARATORS), "")


def spaced(text: Column) -> Column:
    """Lower-case ``text`` with spaces around the characters that are words of their own."""
    return F.lower(F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text))


def word_numbers(words: Column) -> Column:
    """A number for each word: its length in the highest bits, its hash in the others."""
    return F.transform(words, lambda word: F.shiftleft(F.least(F.length(word), F.lit(63)).cast("long"), 57).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 7)))


def longest_words(numbers: Column) -> Column:
    """The longest words of a line, longest first and equally long ones by hash: an order that is the same in all lines and puts rare words first.

    Similar lines have all but a fifth of the longer one's words in common.  So the first three words that both have stand among the first
    ``size / 5 + 3`` of either, and the first two among one less.
    """
    return F.slice(F.sort_array(numbers, asc=False), F.lit(1), F.least(F.floor(F.size(numbers) / 5).cast("int") + 3, F.lit(LONGEST)))


def block_keys(longest: Column, words: int) -> Column:
    """A key for every two or three of the ``longest`` words; those of two leave the last word out."""
    number = [F.get(longest, F.lit(i)) for i in range(LONGEST)]
    keys = [F.when(F.size(longest) > chosen[-1] + 3 - words, F.xxhash64(*(number[i] for i in chosen))) for chosen in combinations(range(LONGEST + words - 3), words)]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def shared_blocks(lines: DataFrame) -> DataFrame:
    """(block, line_hash, size) rows of all keys that more than one line has.

    Lines of a block stand in the order of their number of words; ``before`` is the one ahead of each, ``first`` the block's first.
    """
    order = Window.partitionBy("block").orderBy("size", "line_hash")
    line = F.struct("line_hash", "size")
    keyed = lines.select("line_hash", "size", F.explode(block_keys(F.col("longest"), 2)).alias("block"))
    return keyed.select("block", "line_hash", "size", F.lag(line).over(order).alias("before"), F.lead("line_hash").over(order).alias("after"),
                        F.first(line).over(order).alias("first")).where("before IS NOT NULL OR after IS NOT NULL").drop("after")


def near(one: str, other: str) -> Column:
    """Whether lines of so many words can be similar."""
    return F.abs(F.col(one) - F.col(other)) * 100 <= F.greatest(one, other) * round(100 * (1 - SIMILARITY))


def neighbour_pairs(blocks: DataFrame) -> DataFrame:
    """Each line of ``blocks`` with the one before it and with the first, if near: (a, b), two pairs a line at most."""
    met = blocks.where("before IS NOT NULL").select("line_hash", "size", F.explode(F.array_distinct(F.array("before", "first"))).alias("other"))
    return met.where(near("size", "other.size")).select(
        F.least("line_hash", "other.line_hash").alias("a"), F.greatest("line_hash", "other.line_hash").alias("b")).distinct()


def separate_pairs(blocks: DataFrame, lines: DataFrame, groups: DataFrame, compared: DataFrame) -> DataFrame:
    """The near pairs (a, b) of ``blocks`` that ``groups`` (node, component) does not connect yet, without those ``compared``.

    Blocks whose lines are all in one group, as most large ones are, have none and are left out.  The lines of the others meet again
    under three words, so that two common words alone do not bring all lines that have them together.
    """
    named = blocks.select("block", "line_hash", "size").join(groups.withColumnRenamed("node", "line_hash"), "line_hash", "left").select(
        "block", "line_hash", "size", F.coalesce("component", "line_hash").alias("component"))
    split = named.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    again = named.join(split.select("block"), "block").select("line_hash", "size", "component").distinct()
    rows = again.join(lines.select("line_hash", "longest"), "line_hash").select(
        "line_hash", "size", "component", F.explode(block_keys(F.col("longest"), 3)).alias("block"))
    met = rows.alias("l").join(rows.alias("r"), "block").where((F.col("l.component") < F.col("r.component")) & near("l.size", "r.size"))
    return met.select(F.least("l.line_hash", "r.line_hash").alias("a"), F.greatest("l.line_hash", "r.line_hash").alias("b")).distinct().join(
        compared, ["a", "b"], "left_anti")


def word_letters(numbers: Column) -> Column:
    """One character per word, so that an edit of a word is one edit of the text."""
    letters = F.array(*map(F.lit, LETTERS))
    return F.array_join(F.transform(numbers, lambda number: F.element_at(letters, number.bitwiseAND(len(LETTERS) - 1).cast("int") + 1)), "")


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) of lines whose edit similarity, counted in words, is at least ``SIMILARITY``.

    The time an edit distance takes grows with the square of the length, so a line of a whole document is only affordable in words.
    """
    # Pairs are small but take long to compare, so they are dealt out by number, not by bytes.
    dealt = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    both = (dealt.join(texts.select(F.col("line_hash").alias("a"), F.col("letters").alias("a_line")), "a")
            .join(texts.select(F.col("line_hash").alias("b"), F.col("letters").alias("b_line")), "b"))
    # Integers, because 10 * (1 - 0.8) is a little less than 2.
    most = F.expr(f"int(greatest(length(a_line), length(b_line)) * {round(100 * (1 - SIMILARITY))} div 100)")
    return both.withColumn("most", most).where("levenshtein(a_line, b_line, most) >= 0").select("a", "b")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to drop: (doc, text_hash, places), where ``doc`` is the document's key and places count its lines from 0.

    Lines are one group if they have the same words, or if their edit similarity in words is at least ``SIMILARITY``; groups grow
    over such links.  Short lines are one group only if they are equal but for spaces around them; blank lines are never
    dropped.  The first occurrence, by key and place, stays.
    """
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("content"))

    def parts(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.struct(F.length(bare).alias("length"), F.xxhash64(bare).alias("exact"), word_numbers(line_words(spaced(line))).alias("words"))

    # Words are split and hashed inside the generator, whose output is a column that later steps read instead of splitting again.
    found = rows.select("doc", "text_hash", F.posexplode(F.transform(F.split("content", "\n"), parts)).alias("place", "line")).where("line.length > 0")
    words = F.col("line.words")
    loose = (F.size(words) >= LEAST_WORDS) & (F.col("line.length") >= LEAST_LENGTH)
    lines = materialize(found.select("doc", "text_hash", "place", F.when(loose, F.xxhash64(words)).otherwise(F.col("line.exact")).alias("line_hash"),
                                     F.size(words).alias("size"), F.when(loose, longest_words(words)).alias("longest"),
                                     F.when(loose, word_letters(words)).alias("letters")), "lines")
    where = F.struct("doc", "text_hash", "place")
    distinct = materialize(lines.groupBy("line_hash").agg(F.min(where).alias("first"), F.count("*").alias("n"), F.first("size").alias("size"),
                                                          F.first("longest").alias("longest")), "distinct-lines")
    blocks = materialize(shared_blocks(distinct.where("longest IS NOT NULL")), "line-blocks")
    texts = materialize(lines.select("line_hash", "letters").join(blocks.select("line_hash").distinct(), "line_hash", "left_semi")
                        .dropDuplicates(["line_hash"]), "line-texts")
    # Neighbours connect most similar lines; only lines that are still apart after that are compared with all others of their blocks.
    pairs = materialize(neighbour_pairs(blocks), "line-pairs")
    links = materialize(similar_pairs(pairs, texts), "line-links")
    groups = connected_components(links)
    apart = materialize(separate_pairs(blocks, distinct, groups, pairs), "line-pairs")
    if not apart.isEmpty():
        groups = connected_components(links.union(similar_pairs(apart, texts)))
    discard(blocks, texts, pairs, links, apart)

    named = distinct.join(groups.select(F.col("node").alias("line_hash"), "component"), "line_hash", "left").select(
        "line_hash", "first", "n", F.coalesce("component", "line_hash").alias("component"))
    keepers = named.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("total")).where("total > 1")
    repeated = named.join(keepers, "component").select("line_hash", "keep")
    return (lines.join(repeated, "line_hash").where(where != F.col("keep"))
            .groupBy("doc", "text_hash").agg(F.array_sort(F.collect_set("place")).alias("places")))


def with_repeated_lines(docs: DataFrame, key: str, text: str, out: str) -> DataFrame:
    """Add ``out``: the numbers of the lines to drop from each text, or null.  Rows with equal key and text are one document."""
    found = repeated_lines(docs, key, text).select(F.struct(F.col("doc").alias("doc"), "text_hash", "places").alias("_found"))
    same = F.col(key).eqNullSafe(F.col("_found.doc")) & (F.xxhash64(text) == F.col("_found.text_hash"))
    return docs.join(found, same, "left").withColumn(out, F.col("_found.places")).drop("_found")


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", dropped: str = "dropped_lines") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds, and in ``dropped`` how many each text lost.

    Texts without such lines, null and empty ones included, stay as they are, and so do all other columns.
    """
    found = with_repeated_lines(docs, key, text, "_places")
    lines = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains("_places", place))
    kept = F.when(F.col("_places").isNull(), F.col(text)).otherwise(F.array_join(lines, "\n"))
    return found.withColumns({text: kept, dropped: F.coalesce(F.size("_places"), F.lit(0))}).drop("_places")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the numbers, from 0, of its lines that stand elsewhere already, and how many these are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_lines(docs).withColumnRenamed("doc", "doc_id")
    # Keys are unique here, and without the texts few bytes are left to join.
    places = F.coalesce("places", F.array().cast("array<int>"))
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", places.alias("repeated_lines"), F.size(places).alias("n_repeated"))
