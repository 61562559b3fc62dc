"""Default parameters and the LSH band layout.

The defaults: 5-word shingles,
100-value signatures whose hash seeds start at 5, 20 bands, and a match when
signatures agree in a share of positions strictly above 0.8.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

K = 5
N = 100
SEED = 5
BANDS = 20
THRESHOLD = 0.8


def check_k(k: int) -> int:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"shingle length k must be a positive integer, got {k!r}")
    return k


def check_n(n: int) -> int:
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"signature length n must be a positive integer, got {n!r}")
    return n


@dataclass(frozen=True)
class BandLayout:
    """How a signature of length n is cut for a requested band count.

    ``rows_per_band`` is ``n // bands``; the signature is cut into consecutive
    slices of that many values, so there are ``ceil(n / rows)`` slices and the
    last may be shorter (30 bands of a 100-value signature give 34 slices).
    ``approx_threshold`` is the usual ``(1 / bands) ** (1 / rows)`` estimate of
    where the candidate probability curve is steepest, for the requested count.
    """

    n: int
    bands: int
    rows_per_band: int
    actual_bands: int
    last_band_length: int
    approx_threshold: float


def band_layout(n: int = N, bands: int = BANDS) -> BandLayout:
    check_n(n)
    if not isinstance(bands, int) or bands < 1 or bands > n:
        raise ValueError(f"bands must lie in 1..{n}, got {bands!r}")
    rows = n // bands
    actual = -(-n // rows)
    last = n - rows * (actual - 1)
    return BandLayout(n, bands, rows, actual, last, math.pow(1.0 / bands, 1.0 / rows))


def min_agreements(n: int = N, threshold: float = THRESHOLD) -> int:
    """Least number of agreeing positions m with m / n strictly above threshold."""
    check_n(n)
    for m in range(0, n + 1):
        if m / n > threshold:
            return m
    return n + 1


def lossless_bands(n: int = N, threshold: float = THRESHOLD) -> int:
    """Band count whose candidates include every pair above the threshold.

    A match disagrees in at most n - m positions, so among n - m + 1 disjoint
    bands at least one is identical.  With n = 100 and 0.8 this is 20 bands.
    """
    m = min_agreements(n, threshold)
    if m > n:
        return 1
    return max(1, min(n, n - m + 1))


def agreement_threshold_bands(n: int, agreements: int) -> int:
    """Band count that finds every pair agreeing in at least ``agreements`` positions."""
    return max(1, min(n, n - agreements + 1))
