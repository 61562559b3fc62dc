"""Plain-Python versions of the library's semantics, used as brute-force checks in tests."""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa

from neardup.functions import minhash

SEP = re.compile("[ \t\n\x0b\f\r]+")


def murmur3_32(data: bytes, seed: int) -> int:
    """Textbook MurmurHash3 x86 32-bit, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def tokens(text: str | None):
    if text is None:
        return None
    if text == "":
        return [""]
    c = SEP.sub(" ", text)
    if c == " ":
        return []
    if c.endswith(" "):
        c = c[:-1]
    return c.split(" ")


def shingles(text: str | None, k: int = 5):
    t = tokens(text)
    if t is None:
        return None
    if len(t) >= k:
        return [" ".join(t[i:i + k]) for i in range(len(t) - k + 1)]
    return [" ".join(t)] if t else []


def signature(text: str, k: int = 5, n: int = 100, seed: int = 5):
    """Signature from the textbook hash above (slow; for small inputs)."""
    s = set(shingles(text, k) or [])
    if not s:
        return None
    enc = [x.encode("utf-8") for x in s]
    return [min(murmur3_32(b, seed + i) for b in enc) for i in range(n)]


@functools.lru_cache(maxsize=None)
def fast_signature(text: str, k: int = 5, n: int = 100, seed: int = 5):
    """Signature of the Python tokenization, hashed by the numpy kernel (checked against the textbook hash)."""
    t = tokens(text)
    if not t:
        return None
    sig = minhash.signatures_of_array(pa.array([" ".join(t)]), k, n, seed).to_pylist()[0]
    return tuple(sig)


def jaccard(a: str, b: str, k: int = 5):
    sa, sb = set(shingles(a, k)), set(shingles(b, k))
    u = len(sa | sb)
    return None if u == 0 else len(sa & sb) / u


def matches(docs: dict[str, str], threshold: float = 0.8, n: int = 100, slow: bool = False):
    """Every pair of documents compared; ``(a, b) -> agreements`` for the matching ones."""
    sign = signature if slow else fast_signature
    ids = sorted(d for d in docs if sign(docs[d]) is not None)
    if not ids:
        return {}
    m = np.array([sign(docs[d]) for d in ids])
    out = {}
    for i in range(len(ids)):
        agree = (m[i + 1:] == m[i]).sum(axis=1)
        for j in np.flatnonzero(agree / n > threshold):
            out[(ids[i], ids[i + 1 + j])] = int(agree[j])
    return out


def clusters(docs: dict[str, str], threshold: float = 0.8):
    nb = {d: {d} for d in docs}
    for a, b in matches(docs, threshold):
        nb[a].add(b)
        nb[b].add(a)
    return sorted({tuple(sorted(v)) for v in nb.values()})
