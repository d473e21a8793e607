"""String helpers that stay inside Spark's JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace trimmed by the parsers: spaces, tabs, carriage returns, newlines.
WS_CLASS = r"[ \t\r\n\f\x0B]"


def strip_ws(c: Column) -> Column:
    """Remove whitespace (not only spaces, unlike ``trim``) from both ends."""
    return F.regexp_replace(c, rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def strip_chars(c: Column, chars: str) -> Column:
    """Remove any of ``chars`` from both ends."""
    return F.btrim(c, F.lit(chars))


def extract_title(name: Column) -> Column:
    """Text between the first ``', '`` and the first ``'.'`` after it, else null."""
    start = F.instr(name, ", ")
    rest = F.when(start > 0, F.substring(name, start + 2, 1 << 30))
    dot = F.instr(rest, ".")
    return F.when((start > 0) & (dot > 0), F.substring(rest, F.lit(1), dot - 1))


def last_parenthesized(c: Column) -> Column:
    """Content of the last ``(...)`` of the text, else null."""
    return F.when(c.rlike(r"\(.*\)"), F.regexp_extract(c, r".*\((.*)\)", 1))
