"""Text normalization, tokenization and term statistics over document tables.

Documents are rows with an id and a token array.  Token-level steps explode
the arrays with positions, join word lists (stop words, dictionaries, lemmas,
stems, vectors) as lookup tables, and regroup in position order, so per-word
work is a join and never a Python loop over tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.porter import porter_stem
from sparkmine.operators.joins import lookup_join
from sparkmine.operators.ordering import global_rank


def letters_only_lower(text: Column) -> Column:
    """Non-ASCII-letters become spaces, then lower case."""
    return F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z]", " "))


def split_words(text: Column) -> Column:
    """Words separated by runs of spaces; empty text gives an empty list."""
    return F.filter(F.split(text, " +"), lambda w: w != "")


def unicode_letter_tokens(text: Column) -> Column:
    """Tags ``<...>`` removed, then maximal runs of Unicode letters, lower-cased."""
    stripped = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]*?>", "")
    return F.transform(F.regexp_extract_all(stripped, F.lit(r"(\p{L}+)"), 1), lambda t: F.lower(t))


def explode_tokens(docs: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """``keys..., pos, token`` per token occurrence."""
    return docs.select(*keys, F.posexplode(tokens).alias("pos", "token"))


def regroup_tokens(tokens: DataFrame, docs: DataFrame, keys: list[str], value: str, out: str,
                   empty_default: list | None = None) -> DataFrame:
    """Collect ``value`` per document in ``pos`` order; documents without tokens get ``[]``.

    Each collected list is one document's own tokens, bounded by its length.
    """
    grouped = tokens.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("pos", value))).alias("_s"))
    lists = grouped.select(*keys, F.transform("_s", lambda s: s[value]).alias(out))
    joined = docs.select(*keys).join(lists, keys, "left")
    empty = F.array().cast(lists.schema[out].dataType)
    filled = F.coalesce(F.col(out), empty)
    if empty_default is not None:
        filled = F.when(F.size(filled) == 0, F.array(*[F.lit(v) for v in empty_default])).otherwise(filled)
    return joined.select(*keys, filled.alias(out))


def stem_table(words: DataFrame) -> DataFrame:
    """``token, stem`` for the distinct tokens of ``words``; Python runs once per distinct word."""
    return words.select("token").distinct().select("token", porter_stem(F.col("token")).alias("stem"))


def clean_and_stem(docs: DataFrame, key: str, text: str, stopwords: DataFrame) -> DataFrame:
    """``key, clean_text``: letters only, lower case, stop words dropped, Porter stems, space-joined."""
    words = docs.select(key, split_words(letters_only_lower(F.col(text))).alias("words"))
    toks = explode_tokens(words, [key], "words")
    kept = lookup_join(toks, stopwords.select(F.col("word").alias("token")).distinct(), "token", "left_anti")
    stems = stem_table(kept)
    stemmed = lookup_join(kept, stems, "token")
    lists = regroup_tokens(stemmed, docs, [key], "stem", "stems")
    return lists.select(key, F.array_join("stems", " ").alias("clean_text"))


def term_counts(docs: DataFrame, keys: list[str], tokens: str) -> DataFrame:
    """``keys..., term, n``: occurrences of each distinct term per document."""
    return (docs.select(*keys, F.explode(tokens).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n")))


def top_terms(counts: DataFrame, n: int) -> DataFrame:
    """``term, total`` of the ``n`` terms with the largest total count, ties by term."""
    totals = counts.groupBy("term").agg(F.sum("n").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("term").asc()).limit(n)


def vocabulary_ids(tokens: DataFrame) -> DataFrame:
    """``token, token_id, frequency``: ids 1.. by frequency desc then token; ``<unk>`` is 0.

    The ranking runs over value buckets of the frequency, in parallel.
    """
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
    # Never decreases along (frequency desc, token asc): minus the frequency plus a
    # fraction in [0, 1) that follows the token's first four bytes.
    prefix = F.conv(F.rpad(F.substring(F.hex(F.col("token")), 1, 8), 8, "0"), 16, 10).cast("double") / float(1 << 32)
    keyed = freq.withColumn("_neg", -F.col("frequency").cast("double") + prefix)
    ranked = global_rank(keyed, [F.col("frequency").desc(), F.col("token").asc()], "_neg", out="token_id")
    ranked = ranked.select("token", F.col("token_id").cast("int").alias("token_id"), "frequency")
    unk = tokens.sparkSession.createDataFrame([("<unk>", 0, 0)], "token string, token_id int, frequency bigint")
    return unk.unionByName(ranked)
