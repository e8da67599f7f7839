"""Vectorised views of a text column: words, and fingerprints of spans of bytes.

A column arrives in an Arrow batch as one byte buffer with row offsets. These
helpers cut it into blocks of about a megabyte (always whole texts), find the
words of a block, and give any span of bytes a 64-bit fingerprint, all without
creating a Python object per word. A word is a run of bytes other than the
ASCII white space 0x20 and 0x09-0x0D. NULL reads as an empty text.

The fingerprint of bytes b[s:e] is the polynomial sum (b[i]+1) * B^(i-s)
modulo 2^64, taken from running sums and then scrambled. Equal bytes always
have equal fingerprints.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSES = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """B^i and B^-i modulo 2^64 for i < n; the tables grow to the longest block seen."""
    global _POWERS, _INVERSES
    if len(_POWERS) < n:
        for name, base in (("_POWERS", _BASE), ("_INVERSES", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _POWERS[:n], _INVERSES[:n]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def release_memory() -> None:
    """Give memory that past batches took back to the system: idle Python workers otherwise keep it from others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for consecutive rows of about `max_bytes`; a longer text is a block alone."""
    if not pa.types.is_binary(column.type):
        column = column.cast(pa.string()).cast(pa.large_string())
        column = column.fill_null("") if column.null_count else column
    binary = column.cast(pa.large_binary())
    n = len(binary)
    _, where, values = binary.buffers()
    if n == 0:
        return
    offsets = np.frombuffer(where, dtype=np.int64)[binary.offset:binary.offset + n + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    release_memory()


def fold_ascii_case(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross `offsets`: starts, ends, and each row's first run index."""
    n = len(inside)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[offsets] = True
    breaks[0] = breaks[n] = True
    starts = inside & breaks[:n]
    starts[1:] |= inside[1:] & ~inside[:-1]
    ends = inside & breaks[1:]
    ends[:-1] |= inside[:-1] & ~inside[1:]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, and for each row the index of its first word (with an end mark)."""
    return runs(~IS_SPACE[data], offsets)


class SpanHasher:
    """Fingerprints of spans of one block of bytes."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scramble((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def run_hashes(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Fingerprint of the k consecutive words that begin at each position (the last k-1 have none)."""
    n = max(0, len(word_hashes) - k + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(k):
        total = total * np.uint64(0xD6E8FEB86659FD93) + word_hashes[i:i + n]
    return scramble(total)


def windows_inside(first_word: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(word index, row) of every window of k words that lies in one row."""
    counts = np.maximum(np.diff(first_word) - k + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first_word[:-1][rows] + within, rows


def order_within_rows(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order by row, then by 64-bit key. Rows are small numbers, so both mostly fit one word that sorts fast."""
    if len(keys) == 0:
        return np.zeros(0, np.int64)
    bits = np.uint64(max(1, int(rows.max()).bit_length()))
    packed = (rows.astype(np.uint64) << (np.uint64(64) - bits)) | (keys >> bits)
    order = np.argsort(packed)
    packed, ordered = packed[order], keys[order]
    if ((packed[1:] == packed[:-1]) & (ordered[1:] != ordered[:-1])).any():
        return np.lexsort((keys, rows))
    return order


def packed_rows(docs: DataFrame, *names: str) -> DataFrame:
    """The named columns, and `_row` with all columns: names that are added later cannot clash with those of `docs`."""
    return docs.select(*names, F.struct("*").alias("_row"))


def with_text(text: Column, docs: DataFrame) -> Column:
    """`_row` with another text and its length in characters, in the types of `docs`."""
    length = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return F.col("_row").withField("text", text).withField("n_chars", length)
