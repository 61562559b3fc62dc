"""Words, lines and n-grams of an Arrow string column as numpy arrays.

The text operators of this package work on the UTF-8 buffer of a whole batch:
a word or a line is a byte range, and its 64-bit hash comes from running sums,
so no Python string is built.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf

# Bytes of text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 2 << 20

# Items of a range that are hashed as one sum.
_PART = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
# ASCII letters and digits, and every byte of another character.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


@dataclass
class Texts:
    """A batch's bytes, and the offsets where each text starts (one more than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def texts_of(column: pa.Array) -> Texts:
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset: filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", dtype=np.uint8)[offsets[0]: offsets[-1]]
    return Texts(data, offsets - offsets[0])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a string column of about ``limit`` bytes; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(column):
        used = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, used + limit, side="right")))
        yield column.slice(at, to - at)
        at = to


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every output bit depends on every input bit."""
    h = hashes ^ (hashes >> np.uint64(32))
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range ``[start, end)`` of bytes or code points; equal ranges give equal hashes.

    A running sum of codes times powers of an odd number gives the sum of any
    range; the inverse power takes its position out again. In such sums, long
    patterns of two symbols can cancel out. Ranges over ``_PART`` items are
    therefore hashed part by part, and the parts' hashes are mixed and added.
    """
    parts = np.maximum(1, -(-(ends - starts) // _PART))
    if len(parts) and parts.max() > 1:
        first = np.cumsum(parts) - parts
        nth = np.arange(parts.sum()) - np.repeat(first, parts)
        low = np.repeat(starts, parts) + nth * _PART
        found = _short_range_hashes(data, low, np.minimum(low + _PART, np.repeat(ends, parts)))
        return np.add.reduceat(np.where(nth > 0, mix(found + nth.astype(np.uint64) * _ODD), found), first)
    return _short_range_hashes(data, starts, ends)


def _short_range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, back = _powers(int(_ODD), len(data)), _powers(pow(int(_ODD), -1, 2**64), len(data) + 1)
    codes = _BYTE_CODES[data] if data.dtype == np.uint8 else (data + np.uint64(1)) * _MIX
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes * powers, out=sums[1:])
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * back[starts] + length)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; bytes of other characters stay as they are."""
    return np.where((data >= 65) & (data <= 90), data | np.uint8(32), data)


def word_ranges(texts: Texts, in_word: np.ndarray = ~_IS_SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each run of word bytes.

    By default those are all but white space (space and U+0009 to U+000D).
    """
    inside = np.zeros(len(texts.data) + 2, dtype=bool)
    inside[1:-1] = in_word[texts.data]
    starts_at = inside[1:] & ~inside[:-1]
    ends_at = inside[:-1] & ~inside[1:]
    # A word also ends where its text does, though the next text follows without a gap.
    edges = texts.offsets[1:-1]
    joined = edges[inside[edges] & inside[edges + 1]]
    starts_at[joined] = True
    ends_at[joined] = True
    starts, ends = np.flatnonzero(starts_at), np.flatnonzero(ends_at)
    return starts, ends, texts.owner(starts)


def window_hashes(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``n`` consecutive items of one text, and the index of its first item."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        out = mix(out + hashes[i: i + count] * _ODD + np.uint64(i + 1))
    first = np.flatnonzero(owner[:count] == owner[n - 1: n - 1 + count]) if count else np.zeros(0, dtype=np.int64)
    return out[first], first


def counts_by(owner: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Items (or the sum of their weights) of each of ``n`` texts."""
    return np.bincount(owner, weights=weights, minlength=n)


def repeats(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its text hold an equal one earlier, and does it hold one at all?"""
    keyed = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    ranked = keyed[order]
    same = np.zeros(len(keyed) + 1, dtype=bool)
    same[1:-1] = ranked[1:] == ranked[:-1]
    earlier, repeated = np.empty(len(keyed), dtype=bool), np.empty(len(keyed), dtype=bool)
    earlier[order] = same[:-1]
    repeated[order] = same[:-1] | same[1:]
    return earlier, repeated


def by_slice(column: pa.Array, measure: Callable[[Texts], np.ndarray]) -> pa.Array:
    """One double for each text of a column, measured slice by slice."""
    parts = [measure(texts_of(part)) for part in slices(column)]
    return pa.array(np.concatenate(parts) if parts else np.zeros(0), type=pa.float64())


def double_udf(function: Callable[[pa.Array], pa.Array]):
    """A column function that is evaluated once, however many columns use its result."""
    return arrow_udf(function, "double").asNondeterministic()
