"""HTML text helpers as JVM column expressions (regular expressions, no parser).

They target well-formed listing markup: elements are located by tag and
class, their inner HTML is cut with non-greedy patterns, tags are removed and
character references decoded in one pass.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character references decoded by ``decode_entities`` (name without & and ;, character): the standard names of HTML 4.
NAMED_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'", "nbsp": '\xa0'}

_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);"


def _codepoint_char(hex_digits: Column) -> Column:
    """The character of a hexadecimal code point (UTF-32 decoding of its four bytes); U+FFFD for numbers that are none."""
    digits = F.upper(F.regexp_replace(hex_digits, "^0+", ""))
    code = F.lpad(digits, 8, "0")
    valid = (F.length(digits).between(1, 6)) & (code <= "0010FFFF") & ~code.between("0000D800", "0000DFFF")
    return F.decode(F.unhex(F.when(valid, code).otherwise("0000FFFD")), "UTF-32")


def decode_entities(text: Column) -> Column:
    """Decode named (common set) and numeric character references in one left-to-right pass.

    Unknown names stay as written.  A decoded ``&`` is never decoded again.
    """
    names = F.create_map(*[x for k, v in NAMED_ENTITIES.items() for x in (F.lit(k), F.lit(v))])
    refs = F.regexp_extract_all(text, F.lit(_ENTITY), 1)

    def one(ref: Column) -> Column:
        hexa = F.when(ref.startswith("#x") | ref.startswith("#X"), F.substring(ref, 3, 1000))
        dec = F.when(ref.startswith("#") & ~(ref.startswith("#x") | ref.startswith("#X")),
                     F.conv(F.substring(ref, 2, 16), 10, 16))
        code = F.coalesce(hexa, dec)
        return F.when(code.isNotNull(), _codepoint_char(code)).otherwise(
            F.coalesce(F.element_at(names, ref), F.concat(F.lit("&"), ref, F.lit(";"))))

    decoded = F.transform(refs, one)
    pieces = F.split(text, _ENTITY, -1)
    joined = F.array_join(F.zip_with(pieces, decoded, lambda p, d: F.concat(F.coalesce(p, F.lit("")),
                                                                             F.coalesce(d, F.lit("")))), "")
    return F.when(text.isNull(), F.lit(None)).when(~text.contains("&"), text).otherwise(joined)


def strip_tags(html: Column) -> Column:
    """Remove every tag; nothing is inserted in its place."""
    return F.regexp_replace(html, r"<[^>]*>", "")


def element_text(html: Column) -> Column:
    """Text of an element's inner HTML: tags removed, character references decoded."""
    return decode_entities(strip_tags(html))


def class_pattern(tag: str, cls: str) -> str:
    """Regex for an opening ``tag`` whose class list contains the word ``cls``."""
    return rf'<{tag}\b[^>]*\bclass="(?:[^"]*\s)?{cls}(?:\s[^"]*)?"[^>]*>'


def first_group(html: Column, pattern: str) -> Column:
    """Group 1 of the first match of ``pattern``; null when there is none (one regex pass)."""
    return F.get(F.regexp_extract_all(html, F.lit(pattern), 1), 0)


def inner(html: Column, open_pattern: str, tag: str) -> Column:
    """Inner HTML of the first element matching ``open_pattern`` up to its first closing tag; null if absent."""
    return first_group(html, rf"(?s){open_pattern}(.*?)</{tag}>")
