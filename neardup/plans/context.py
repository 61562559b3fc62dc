"""Shared inputs of the table-driven jobs: table paths and the matching context."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import lsh
from neardup.operators.signatures import SignatureGroups, minhash_signatures, signature_groups
from neardup.session import saved
from neardup.sources.corpus import current_corpus, read_articles, read_collections


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_articles(spark, table_path(tables_dir, "articles"))


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus of the article log in ``tables_dir``.

    Persisted (memory, spilling to disk): jobs read it several times, and
    recomputing it would shuffle the whole log again.
    """
    return current_corpus(articles(spark, tables_dir)).persist()


def collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_collections(spark, table_path(tables_dir, "collections"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass
class Matching:
    """Signatures of a corpus, their groups and the matching group pairs."""

    docs: DataFrame
    signatures: DataFrame
    groups: SignatureGroups
    matches: DataFrame
    k: int
    n: int
    seed: int
    threshold: float

    def document_matches(self) -> DataFrame:
        """``(id_a, id_b, agreements, similarity)`` for every matching document pair."""
        pairs = lsh.expand_group_pairs(self.matches, self.groups, ["agreements"],
                                       {"agreements": F.lit(self.n)})
        return pairs.withColumn("similarity", lsh.similarity_of("agreements", self.n))


def matching(docs: DataFrame, k: int = params.K, n: int = params.N, seed: int = params.SEED,
             threshold: float = params.THRESHOLD, bands: int | None = None,
             id_col: str = "doc_id", text_col: str = "text") -> Matching:
    """Sign ``docs`` and find matching signature groups.

    With ``bands`` None the band count is the lossless one for the threshold
    (20 at the defaults), so the matches equal those of comparing every pair.
    Signatures, groups and matches are saved, since several joins read each.
    """
    sigs = saved(minhash_signatures(docs, k, n, seed, id_col, text_col), "signatures")
    groups = signature_groups(sigs, n).saved()
    matches = saved(lsh.group_matches(groups, threshold, bands), "group-matches")
    return Matching(docs, sigs, groups, matches, k, n, seed, threshold)
