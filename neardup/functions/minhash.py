"""MinHash signatures of word shingles, computed on Arrow batches with numpy.

Spark has no seeded 32-bit MurmurHash3 function (``F.hash`` has a fixed seed
and mixes the trailing bytes differently), so signatures are the one place the
library runs Python inside a task.  The kernel works on the raw UTF-8 buffer of
an Arrow string array, so no Python string is ever built:

* The input of a row is its *normalized* text: separator runs replaced by one
  space and a trailing separator removed (``functions.text.normalized_text``).
  Tokens are then exactly the pieces between single spaces, and a shingle of
  k tokens is one contiguous byte range of the buffer.
* The seed-independent part of MurmurHash3 (mixing each 4-byte block) is done
  once per shingle; the seed-dependent chain runs on a few seeds at once,
  one block at a time, over the shingles still active.
* Each hash is read as a signed 32-bit integer before the per-document
  minimum is taken.

Rows whose input is null (no tokens) get a null signature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# MurmurHash3 x86 32-bit constants (Austin Appleby's public-domain algorithm).
_C1 = np.uint32(0xCC9E2D51)
_C2 = np.uint32(0x1B873593)
_N = np.uint32(0xE6546B64)
_F1 = np.uint32(0x85EBCA6B)
_F2 = np.uint32(0xC2B2AE35)
_TAIL_MASK = np.array([0x0, 0xFF, 0xFFFF, 0xFFFFFF], dtype=np.uint32)

# Shingles hashed together; bounds the shingles x seeds matrix (about 6 MB at n = 100).
CHUNK = 16384
# Seeds under which they are hashed at once, so that the hashes being mixed stay in the processor's cache.
SEEDS_AT_ONCE = 4


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _mix_block(k: np.ndarray) -> np.ndarray:
    k = k * _C1
    k = _rotl(k, 15)
    return k * _C2


def _word_view(data: np.ndarray) -> np.ndarray:
    """Little-endian uint32 starting at every byte offset of ``data`` (zero padded)."""
    padded = np.zeros(len(data) + 4, dtype=np.uint8)
    padded[: len(data)] = data
    return np.ndarray(shape=(len(data) + 1,), dtype="<u4", buffer=padded, strides=(1,))


def murmur3_matrix(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                   seeds: np.ndarray) -> np.ndarray:
    """MurmurHash3 x86-32 of byte ranges under many seeds.

    ``words`` is ``_word_view`` of the byte buffer, ``starts``/``lengths`` give
    each byte range, ``seeds`` the uint32 seeds.  Returns a (ranges, seeds)
    uint32 matrix.
    """
    count = len(starts)
    out = np.empty((len(seeds), count), dtype=np.uint32)
    if count == 0:
        return out.T
    nblocks = lengths >> 2
    order = np.argsort(-nblocks, kind="stable")
    s_starts = starts[order]
    s_lengths = lengths[order]
    s_blocks = nblocks[order]
    back = np.empty(count, dtype=np.int64)
    back[order] = np.arange(count)
    # active[b] = how many shingles have more than b blocks (a prefix, as sorted).
    active = count - np.searchsorted(s_blocks[::-1], np.arange(int(s_blocks[0])), side="right")
    blocks = [_mix_block(words[s_starts[:m] + 4 * b]) for b, m in enumerate(active)]
    tail = _mix_block(words[s_starts + 4 * s_blocks] & _TAIL_MASK[s_lengths & 3]) ^ s_lengths.astype(np.uint32)
    hashes = np.empty((min(SEEDS_AT_ONCE, len(seeds)), count), dtype=np.uint32)
    spare = np.empty_like(hashes)
    for lo in range(0, len(seeds), SEEDS_AT_ONCE):
        some = seeds[lo:lo + SEEDS_AT_ONCE]
        h, t = hashes[:len(some)], spare[:len(some)]
        h[:] = some[:, None]
        for k in blocks:
            hb, tb = h[:, :len(k)], t[:, :len(k)]
            hb ^= k
            np.right_shift(hb, np.uint32(19), out=tb)
            hb <<= np.uint32(13)
            hb |= tb
            hb *= np.uint32(5)
            hb += _N
        h ^= tail
        for shift, factor in ((16, _F1), (13, _F2), (16, None)):
            np.right_shift(h, np.uint32(shift), out=t)
            h ^= t
            if factor is not None:
                h *= factor
        np.take(h, back, axis=1, out=out[lo:lo + len(some)], mode="clip")
    return out.T


def shingle_ranges(data: np.ndarray, offsets: np.ndarray, valid: np.ndarray, k: int):
    """Byte ranges of the word k-shingles of normalized texts laid out in one buffer.

    Returns ``(starts, lengths, counts)``: the start and length of every shingle
    in document order, and the number of shingles of each row.  A row with T
    tokens has T - k + 1 shingles when T >= k, one shingle (its whole text) when
    0 < T < k, and none when it is not valid.
    """
    n_rows = len(offsets) - 1
    row_start = offsets[:-1]
    row_end = offsets[1:]
    spaces = np.flatnonzero(data == 32)
    # Spaces of valid rows only; invalid (null) rows hold no bytes.
    space_counts = np.diff(np.searchsorted(spaces, offsets))
    n_tokens = np.where(valid, space_counts + 1, 0)
    tok_start = np.sort(np.concatenate([row_start[valid], spaces + 1]))
    tok_end = np.sort(np.concatenate([row_end[valid], spaces]))
    first_token = np.concatenate([[0], np.cumsum(n_tokens)[:-1]])
    long_rows = n_tokens >= k
    counts = np.where(long_rows, n_tokens - k + 1, np.where(n_tokens > 0, 1, 0)).astype(np.int64)
    total = int(counts.sum())
    if total == 0:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, counts
    row_of = np.repeat(np.arange(n_rows), counts)
    first_shingle = np.concatenate([[0], np.cumsum(counts)[:-1]])
    within = np.arange(total) - first_shingle[row_of]
    is_long = long_rows[row_of]
    # Short rows point at their first token; the index is only used for long rows.
    tok = first_token[row_of] + np.where(is_long, within, 0)
    last = tok + np.where(is_long, k - 1, 0)
    starts = np.where(is_long, tok_start[tok], row_start[row_of])
    ends = np.where(is_long, tok_end[last], row_end[row_of])
    return starts.astype(np.int64), (ends - starts).astype(np.int64), counts


# Rows are signed in slices of about this many text bytes, bounding the index arrays.
SLICE_BYTES = 1 << 20


def signatures_of_array(texts: pa.Array, k: int, n: int, seed: int) -> pa.Array:
    """MinHash signatures (``list<int32>``) of an Arrow array of normalized texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    if len(texts) > 1 and int(sizes.sum()) > SLICE_BYTES:
        ends = np.cumsum(sizes)
        parts, lo = [], 0
        while lo < len(texts):
            hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] - sizes[lo] + SLICE_BYTES, side="right")))
            parts.append(_signatures_of_slice(texts.slice(lo, hi - lo), k, n, seed))
            lo = hi
        return pa.concat_arrays(parts)
    return _signatures_of_slice(texts, k, n, seed)


def _signatures_of_slice(texts: pa.Array, k: int, n: int, seed: int) -> pa.Array:
    if pa.types.is_large_string(texts.type):
        off_type = np.int64
    else:
        texts = texts.cast(pa.string()) if not pa.types.is_string(texts.type) else texts
        off_type = np.int32
    n_rows = len(texts)
    bufs = texts.buffers()
    offsets = np.frombuffer(bufs[1], dtype=off_type)[texts.offset: texts.offset + n_rows + 1].astype(np.int64)
    base = int(offsets[0]) if n_rows else 0
    end = int(offsets[-1]) if n_rows else 0
    data = (np.frombuffer(bufs[2], dtype=np.uint8)[base:end] if bufs[2] is not None and end > base
            else np.zeros(0, dtype=np.uint8))
    offsets = offsets - base
    valid = ~np.asarray(texts.is_null().to_numpy(zero_copy_only=False), dtype=bool)

    starts, lengths, counts = shingle_ranges(data, offsets, valid, k)
    words = _word_view(data)
    seeds = (np.arange(n, dtype=np.int64) + seed).astype(np.uint32)
    has = counts > 0
    sig = np.full((n_rows, n), np.iinfo(np.int32).max, dtype=np.int32)
    row_of = np.repeat(np.arange(n_rows), counts)
    total = len(starts)
    for lo in range(0, total, CHUNK):
        hi = min(lo + CHUNK, total)
        hashed = murmur3_matrix(words, starts[lo:hi], lengths[lo:hi], seeds).view(np.int32)
        rows = row_of[lo:hi]
        seg = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        mins = np.minimum.reduceat(hashed, seg, axis=0)
        seg_rows = rows[seg]
        sig[seg_rows] = np.minimum(sig[seg_rows], mins)
    values = pa.array(sig[has].reshape(-1), type=pa.int32())
    list_offsets = np.zeros(n_rows + 1, dtype=np.int32)
    list_offsets[1:] = np.cumsum(np.where(has, n, 0))
    return pa.ListArray.from_arrays(pa.array(list_offsets, type=pa.int32()), values,
                                    mask=pa.array(~has))


def murmur3_32(data: bytes, seed: int) -> int:
    """Signed MurmurHash3 x86-32 of one byte string (for small checks)."""
    buf = np.frombuffer(data, dtype=np.uint8)
    h = murmur3_matrix(_word_view(buf), np.array([0]), np.array([len(data)]),
                       np.array([seed], dtype=np.uint32))
    return int(h.view(np.int32)[0, 0])


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the tokens of normalized texts, one text after the other, and each text's number of tokens."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8)[offsets[0]: offsets[-1]] if held is not None else np.zeros(0, dtype=np.uint8)
    valid = ~texts.is_null().to_numpy(zero_copy_only=False)
    starts, lengths, counts = shingle_ranges(data, offsets - offsets[0], valid, 1)
    words, seeds = _word_view(data), np.array([0x2545F491, 0x9E3779B9], dtype=np.uint32)
    halves = [murmur3_matrix(words, starts[i: i + CHUNK], lengths[i: i + CHUNK], seeds) for i in range(0, len(starts), CHUNK)]
    pairs = np.concatenate(halves).astype(np.uint64) if halves else np.zeros((0, 2), dtype=np.uint64)
    return pairs[:, 0] << np.uint64(32) | pairs[:, 1], counts
