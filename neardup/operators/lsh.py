"""Banded locality-sensitive hashing over MinHash signatures.

A signature of n values is cut into consecutive bands of ``r = n // bands``
values.  Two signatures are candidates when some band index holds identical
values in both; candidates are scored by the share of positions on which the
signatures agree, and match when that share is strictly above the threshold.

The bucket join is an equi-join on ``(band_idx, 64-bit hash of the band)``,
re-checked on the band values, so a hash collision never creates a candidate.
Buckets of many signatures are cut into blocks, and every two blocks are joined
as a bucket of their own, so no task forms all pairs of a large family.

Pairs are formed between signature groups (see ``signatures.SignatureGroups``)
and expanded to documents only where a result lists documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neardup import params
from neardup.operators.signatures import SignatureGroups
from neardup.session import saved


def agreement_count(a, b) -> Column:
    """Positions where two signatures hold the same value; unequal lengths are an error."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda z: z))
    return F.when(F.size(a) != F.size(b),
                  F.raise_error(F.lit("signatures must be of equal length"))).otherwise(same).cast("int")


def band_rows(signatures: DataFrame, n: int = params.N, bands: int = params.BANDS,
              id_col: str = "doc_id") -> DataFrame:
    """``(id, band_idx, band)``: every band of every non-null signature."""
    layout = params.band_layout(n, bands)
    r = layout.rows_per_band
    sig = F.col("signature")
    cut = F.transform(F.sequence(F.lit(0), F.lit(layout.actual_bands - 1)),
                      lambda b: F.slice(sig, b * r + 1, r))
    return (signatures.where(sig.isNotNull())
            .select(F.col(id_col), F.posexplode(cut).alias("band_idx", "band"))
            .withColumn("band_idx", F.col("band_idx").cast("int")))


def lsh_bands(signatures: DataFrame, n: int = params.N, bands: int = params.BANDS) -> DataFrame:
    """``(doc_id, band_idx, band)`` for documents with a signature."""
    return band_rows(signatures, n, bands, "doc_id")


def lsh_buckets(signatures: DataFrame, n: int = params.N, bands: int = params.BANDS) -> DataFrame:
    """``(band_idx, band, members, n_members)``: one row per distinct band value, singletons kept."""
    rows = lsh_bands(signatures, n, bands)
    return (rows.groupBy("band_idx", "band")
            .agg(F.array_sort(F.collect_set("doc_id")).alias("members"))
            .withColumn("n_members", F.size("members").cast("long")))


def _keyed_bands(ids: DataFrame, id_col: str, n: int, bands: int | list[int]) -> DataFrame:
    """Band rows keyed for the bucket join; several layouts can share one join."""
    layouts = bands if isinstance(bands, list) else [bands]
    parts = []
    for b in layouts:
        rows = band_rows(ids, n, b, id_col).withColumn("layout", F.lit(b))
        parts.append(rows)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.withColumn("bkey", F.xxhash64("band_idx", "band"))


BUCKET = ["layout", "band_idx", "bkey"]
# Signatures of one bucket that are joined at once.
BLOCK = 4096


def _in_blocks(rows: DataFrame, buckets: DataFrame, own: str, other: str, block: int) -> DataFrame:
    """The rows with a ``block_<own>`` of their own, once for each ``block_<other>`` of the other side of their bucket.

    ``buckets`` counts the rows of large buckets by side, as ``n_a`` and ``n_b``.
    """
    def blocks(side: str) -> Column:
        return F.coalesce(F.ceil(F.col(f"n_{side}") / block), F.lit(1)).cast("int")

    return rows.join(buckets, BUCKET, "left").withColumns({
        f"block_{own}": F.pmod(F.xxhash64(own), blocks(own)).cast("int"),
        f"block_{other}": F.explode(F.sequence(F.lit(0), blocks(other) - 1))}).drop("n_a", "n_b")


def bucket_pairs(left: DataFrame, right: DataFrame | None, n: int = params.N,
                 bands: int | list[int] = params.BANDS, block: int = BLOCK) -> DataFrame:
    """Distinct id pairs sharing a bucket, with the number of shared band indices.

    ``left`` and ``right`` hold ``(id, signature)``.  With ``right`` None the
    pairs are within ``left`` and ordered ``a < b``; otherwise ``a`` comes from
    left and ``b`` from right.  With a list of band counts, the result carries
    a ``layout`` column and holds the pairs of each layout.  Buckets of more
    than ``block`` signatures are joined in blocks.
    Returns ``(layout, a, b, n_shared)``.
    """
    lb = _keyed_bands(left, "id", n, bands).select(*BUCKET, F.col("id").alias("a"), F.col("band").alias("band_a"))
    rb = _keyed_bands(left if right is None else right, "id", n, bands).select(*BUCKET, F.col("id").alias("b"), F.col("band").alias("band_b"))
    large_a, large_b = (rows.groupBy(*BUCKET).agg(F.count("*").alias(f"n_{side}")).where(F.col(f"n_{side}") > block)
                        for rows, side in ((lb, "a"), (rb, "b")))
    large = saved(large_a.withColumn("n_b", F.col("n_a")) if right is None else large_a.join(large_b, BUCKET, "full"), "large-buckets")
    keys = BUCKET
    if not large.isEmpty():
        lb, rb = _in_blocks(lb, large, "a", "b", block), _in_blocks(rb, large, "b", "a", block)
        keys = [*BUCKET, "block_a", "block_b"]
    joined = lb.join(rb, keys).where(F.col("band_a") == F.col("band_b"))
    if right is None:
        joined = joined.where(F.col("a") < F.col("b"))
    return joined.groupBy("layout", "a", "b").agg(F.count("*").cast("int").alias("n_shared"))


def score_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame | None = None) -> DataFrame:
    """Attach ``agreements`` to ``(a, b, ...)`` pairs from ``(id, signature)`` tables."""
    right = left if right is None else right
    sa = left.select(F.col("id").alias("a"), F.col("signature").alias("sig_a"))
    sb = right.select(F.col("id").alias("b"), F.col("signature").alias("sig_b"))
    return (pairs.join(sa, "a").join(sb, "b")
            .withColumn("agreements", agreement_count("sig_a", "sig_b"))
            .drop("sig_a", "sig_b"))


def _group_ids(groups: SignatureGroups) -> DataFrame:
    return groups.groups.select(F.col("gid").alias("id"), "signature")


def group_candidates(groups: SignatureGroups, bands: int | list[int] = params.BANDS) -> DataFrame:
    """Scored candidate pairs of signature groups: ``(layout, a, b, n_shared, agreements)``."""
    ids = _group_ids(groups)
    pairs = bucket_pairs(ids, None, groups.n, bands)
    return score_pairs(pairs, ids)


def group_matches(groups: SignatureGroups, threshold: float = params.THRESHOLD,
                  bands: int | None = None) -> DataFrame:
    """Matching group pairs ``(a, b, agreements)`` with ``a < b``.

    With ``bands`` None the lossless band count for the threshold is used, so
    the result equals a comparison of every pair.
    """
    b = params.lossless_bands(groups.n, threshold) if bands is None else bands
    m = params.min_agreements(groups.n, threshold)
    return (group_candidates(groups, b).where(F.col("agreements") >= m)
            .select("a", "b", "agreements"))


def expand_group_pairs(group_pairs: DataFrame, groups: SignatureGroups, value_cols: list[str],
                       same_group_values: dict[str, Column]) -> DataFrame:
    """Document pairs ``(id_a, id_b, *value_cols)`` from group pairs, plus pairs inside each group.

    Pairs of documents sharing a signature take ``same_group_values``.
    The result is as large as the document pairs it lists.
    """
    m = groups.members
    ma = m.select(F.col("gid").alias("a"), F.col("doc_id").alias("x"))
    mb = m.select(F.col("gid").alias("b"), F.col("doc_id").alias("y"))
    across = group_pairs.join(ma, "a").join(mb, "b")
    across = across.select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
                           *value_cols)
    inside = (m.select("gid", F.col("doc_id").alias("x"))
              .join(m.select("gid", F.col("doc_id").alias("y")), "gid")
              .where(F.col("x") < F.col("y"))
              .select(F.col("x").alias("id_a"), F.col("y").alias("id_b"),
                      *[same_group_values[c].alias(c) for c in value_cols]))
    return across.unionByName(inside)


def similarity_of(agreements, n: int) -> Column:
    a = F.col(agreements) if isinstance(agreements, str) else agreements
    return (a.cast("double") / F.lit(float(n))).alias("similarity")
