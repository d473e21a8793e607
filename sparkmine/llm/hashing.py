"""Words and word n-grams of many texts at once, as 64-bit hashes.

Everything here works on whole Arrow string columns: the UTF-8 bytes of a
slice of rows form one NumPy array, and word borders, word hashes and n-gram
hashes are computed for all its texts together.  No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier has an inverse modulo 2**64, so a word's hash does not depend on where the word stands.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 1 << 20

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


class Slice(NamedTuple):
    """Rows ``first .. first + len(offsets) - 2`` of a column: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Every word of a slice: its byte range, its hash, and per text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def byte_table(separators: bytes) -> np.ndarray:
    """Map each byte to itself, A-Z to a-z, ``separators`` to 0, and a byte 0 that belongs to words to 255, which UTF-8 lacks."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


SPACE_SEPARATED = byte_table(SPACES)
# Words of letters and digits: every other ASCII character separates; all non-ASCII characters belong to words.
LETTERS_AND_DIGITS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``n + 1`` offsets; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of at most ``max_bytes``; a longer text is a slice of its own."""
    data, offsets = string_bytes(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``."""
    return _powers(base, max(SLICE_BYTES + 1, 1 << int(n).bit_length()))[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def split_words(texts: Slice, table: np.ndarray) -> Words:
    """Find and hash the words of a slice; a byte that ``table`` maps to 0 separates, and so does the end of a text."""
    data = table[texts.data]
    n = len(data)
    if not n:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(texts.offsets), np.int64))
    inside = data != 0
    before = np.zeros(n + 1, bool)
    before[1:] = inside
    before[texts.offsets] = False
    after = np.zeros(n + 1, bool)
    after[:-1] = inside
    after[texts.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(data * powers(BASE, n), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(BASE_INVERSE, n)[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, texts.offsets))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and per text the index of its first one.

    A text of fewer words, but not none, has its whole word sequence as its only run.
    """
    counts = np.diff(words.bounds)
    rolled = np.zeros(max(0, len(words.hashes) - n + 1), np.uint64)
    for k in range(n):
        rolled = mix(rolled + words.hashes[k: k + len(rolled)] + np.uint64(k + 1))
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(bounds[-1]) - bounds[text] + words.bounds[text]
    whole = counts[text] >= n
    out = np.zeros(len(at), np.uint64)
    out[whole] = rolled[at[whole]]
    for k in range(n - 1):
        longer = np.flatnonzero(~whole & (counts[text] > k))
        out[longer] = mix(out[longer] + words.hashes[at[longer] + k] + np.uint64(n + 1))
    return out, bounds
