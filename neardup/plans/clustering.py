"""Near-duplicate clustering of the current corpus, and the tables around it.

Each function takes a SparkSession and the folder holding the tables
(``articles.parquet`` and friends) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import clusters as cl
from neardup.operators import lsh
from neardup.operators.signatures import minhash_signatures
from neardup.plans import context


def current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest version of each document of the article log, removed documents gone."""
    return context.corpus(spark, tables_dir)


def signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, signature)`` of every current document."""
    return minhash_signatures(context.corpus(spark, tables_dir))


def bands(spark: SparkSession, tables_dir: str, n_bands: int = params.BANDS) -> DataFrame:
    """``(doc_id, band_idx, band)``: the LSH bands of every signature."""
    return lsh.lsh_bands(signatures(spark, tables_dir), params.N, n_bands)


def buckets(spark: SparkSession, tables_dir: str, n_bands: int = params.BANDS) -> DataFrame:
    """``(band_idx, band, members, n_members)``: LSH buckets, singletons included."""
    return lsh.lsh_buckets(signatures(spark, tables_dir), params.N, n_bands)


def candidate_pairs(spark: SparkSession, tables_dir: str, n_bands: int = params.BANDS) -> DataFrame:
    """``(id_a, id_b, n_shared_bands)``: distinct document pairs sharing an LSH bucket."""
    m = context.matching(context.corpus(spark, tables_dir))
    layout = params.band_layout(m.n, n_bands)
    cand = lsh.group_candidates(m.groups, n_bands).select("a", "b", "n_shared")
    pairs = lsh.expand_group_pairs(cand, m.groups, ["n_shared"],
                                   {"n_shared": F.lit(layout.actual_bands)})
    return pairs.select("id_a", "id_b", F.col("n_shared").cast("int").alias("n_shared_bands"))


def pair_similarity(spark: SparkSession, tables_dir: str, n_bands: int = params.BANDS) -> DataFrame:
    """``(id_a, id_b, agreements, similarity)`` for every LSH candidate pair."""
    m = context.matching(context.corpus(spark, tables_dir))
    cand = lsh.group_candidates(m.groups, n_bands).select("a", "b", "agreements")
    pairs = lsh.expand_group_pairs(cand, m.groups, ["agreements"], {"agreements": F.lit(m.n)})
    return pairs.select("id_a", "id_b", F.col("agreements").cast("int"),
                        lsh.similarity_of("agreements", m.n))


def matching_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_a, id_b, similarity)``: document pairs agreeing in more than 80 of 100 positions."""
    m = context.matching(context.corpus(spark, tables_dir))
    return m.document_matches().select("id_a", "id_b", "similarity")


def match_neighborhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, members, n_members)``: each document with every document it matches."""
    m = context.matching(context.corpus(spark, tables_dir))
    return cl.document_neighborhoods(m.groups, m.matches)


def _clusters(spark: SparkSession, tables_dir: str, n_bands: int | None) -> cl.ClusterSet:
    m = context.matching(context.corpus(spark, tables_dir), bands=n_bands)
    return cl.cluster_set(m.groups, m.matches)


def lsh_clusters(spark: SparkSession, tables_dir: str, n_bands: int = params.BANDS) -> DataFrame:
    """``(members)``: distinct clusters found through 20-band LSH."""
    return _clusters(spark, tables_dir, n_bands).members()


def brute_force_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(members)``: distinct clusters over all pairs, compared by lossless banding."""
    return _clusters(spark, tables_dir, None).members()


def cluster_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(size, n_clusters)`` of the LSH clusters."""
    return cl.cluster_size_histogram(lsh_clusters(spark, tables_dir))


def nested_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(inner, outer)``: cluster pairs where one is a strict subset of the other."""
    return cl.nested_clusters(_clusters(spark, tables_dir, params.BANDS))


def maximal_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(members, n_members)``: clusters contained in no other cluster."""
    return cl.maximal_clusters(_clusters(spark, tables_dir, params.BANDS))


def overlapping_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(cluster_a, cluster_b, n_shared)``: clusters that share members, neither inside the other."""
    m = context.matching(context.corpus(spark, tables_dir), bands=params.BANDS)
    return cl.overlapping_clusters(cl.cluster_set(m.groups, m.matches), m.groups)
