"""Parsers for line-oriented text tables: adjacency lists, baskets, titles, word vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions.strings import strip_ws

# One CSV field and the comma that ends it: a double-quoted field (quotes doubled inside, optional blanks
# around it) or any run of non-commas.  Possessive repeats keep long fields from using up the stack.
CSV_FIELD_PATTERN = r'(\s*+"[^"]*+(?:""[^"]*+)*+"\s*+|[^,]*+),'


def csv_fields(line: Column) -> Column:
    """Split one CSV record into its fields, quotes removed, blanks stripped.

    A blank line has no fields; an empty field is the empty string.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    cleaned = F.transform(raw, lambda f: strip_ws(_unquote(strip_ws(f))))
    return F.when(strip_ws(line) == "", F.array().cast("array<string>")).otherwise(cleaned)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def read_adjacency(friend_lists: DataFrame) -> DataFrame:
    """``user_id, friends`` text rows -> ``user_id, friends array<bigint>``.

    Identical repeated rows collapse to one; entries are trimmed and read as
    bigint; empty text gives an empty list.  A user with several different rows
    keeps one row per distinct text.
    """
    rows = friend_lists.select("user_id", "friends").dropDuplicates()
    parts = F.transform(F.split(F.col("friends"), ","), strip_ws)
    ids = F.transform(F.filter(parts, lambda s: s != ""), lambda s: s.try_cast("bigint"))
    return rows.select("user_id", F.filter(ids, lambda x: x.isNotNull()).alias("friend_ids"))


def read_baskets(basket_lines: DataFrame) -> DataFrame:
    """``line_no, line`` -> ``basket_id, items array<string>`` in field order."""
    return basket_lines.select(F.col("line_no").alias("basket_id"),
                               csv_fields(F.col("line")).alias("items"))
