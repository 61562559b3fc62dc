"""The MinHash signature column: an Arrow UDF over the normalized text."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from neardup import params
from neardup.functions import minhash
from neardup.functions.text import normalized_text


@functools.lru_cache(maxsize=None)
def _signature_udf(k: int, n: int, seed: int):
    kernel = minhash.signatures_of_array

    @arrow_udf("array<int>")
    def signature(texts: pa.Array) -> pa.Array:
        return kernel(texts, k, n, seed)

    return signature


def minhash_signature(text, k: int = params.K, n: int = params.N, seed: int = params.SEED) -> Column:
    """``array<int>`` MinHash signature of a text column; null when it has no shingles.

    Position i is the minimum, over the text's word k-shingles, of the signed
    32-bit x86 MurmurHash3 of the shingle's UTF-8 bytes with seed ``seed + i``.
    """
    params.check_k(k)
    params.check_n(n)
    return _signature_udf(k, n, seed)(normalized_text(text))
