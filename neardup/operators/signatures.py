"""MinHash signatures of a corpus and groups of documents with equal signatures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup import params
from neardup.functions.signature import minhash_signature
from neardup.session import saved


def minhash_signatures(docs: DataFrame, k: int = params.K, n: int = params.N, seed: int = params.SEED,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, signature)``: one row per document; null signature when it has no shingle.

    Signatures need no shuffle: each task hashes its own rows.
    """
    return docs.select(F.col(id_col).alias("doc_id"),
                       minhash_signature(F.col(text_col), k, n, seed).alias("signature"))


@dataclass
class SignatureGroups:
    """Documents grouped by identical signature.

    Copies of one text (or texts that differ only in white space) have equal
    signatures, and a family of copies can hold a large share of a corpus.
    Matching works on one representative per distinct signature, so such a
    group costs one row in every band instead of its size squared in pairs.
    Equal signatures always match each other (threshold < 1), and have equal
    neighbourhoods, so results expand back to documents exactly.

    * ``groups``: ``gid, signature, n_docs`` with ``gid`` the least doc_id.
    * ``members``: ``doc_id, gid`` for documents with a signature.
    * ``unsigned``: ``doc_id`` of documents without a signature.
    """

    groups: DataFrame
    members: DataFrame
    unsigned: DataFrame
    n: int

    def saved(self) -> "SignatureGroups":
        return SignatureGroups(saved(self.groups, "signature-groups"), saved(self.members, "group-members"), self.unsigned, self.n)


def signature_groups(signatures: DataFrame, n: int = params.N) -> SignatureGroups:
    signed = signatures.where(F.col("signature").isNotNull())
    groups = signed.groupBy("signature").agg(F.min("doc_id").alias("gid"), F.count("*").alias("n_docs"))
    members = signed.join(groups.select("signature", "gid"), "signature").select("doc_id", "gid")
    unsigned = signatures.where(F.col("signature").isNull()).select("doc_id")
    return SignatureGroups(groups.select("gid", "signature", "n_docs"), members, unsigned, n)
