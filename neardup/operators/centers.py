"""Disjoint clusters around centres: every document matches the centre of its cluster.

Documents are taken in a fixed order, those with most matches first.  One that
no centre has taken yet becomes a centre and takes its matches.  The order is
resolved in rounds over signature groups: a group whose open neighbours all
come later becomes a centre, and the neighbours of centres are closed.  Each
round settles the first open group at least.  A closed group belongs to its
first centre, which is known when all centres are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.operators import lsh
from neardup.operators.signatures import SignatureGroups
from neardup.session import checkpoint_root


def center_clusters(groups: SignatureGroups, group_matches: DataFrame) -> DataFrame:
    """``(doc_id, center_id, similarity, cluster_size)`` for every document.

    Documents of one signature match each other and the same others, so they
    share a cluster, and the least id among them comes first.
    """
    checkpoint_root(groups.groups.sparkSession)
    pairs = group_matches.select("a", "b", "agreements")
    edges = pairs.toDF("gid", "other", "agreements").unionByName(pairs.toDF("other", "gid", "agreements")).checkpoint()
    sizes = groups.groups.select("gid", "n_docs")
    around = edges.join(sizes.toDF("other", "n_other"), "other").groupBy("gid").agg(F.sum("n_other").alias("n_around"))
    place = F.struct((-F.col("n_docs") - F.coalesce("n_around", F.lit(0))).alias("fewest"), F.col("gid").alias("id"))
    nodes = sizes.join(around, "gid", "left").select("gid", "n_docs", place.alias("place"), F.lit("open").alias("state")).checkpoint()

    def neighbours(state: str) -> DataFrame:
        found = nodes.where(F.col("state") == state).select(F.col("gid").alias("other"), F.col("place").alias("place_there"))
        return edges.join(found, "other").groupBy("gid").agg(F.min(F.struct("place_there", "agreements")).alias(state))

    while not nodes.where("state = 'open'").isEmpty():
        seen = nodes.join(neighbours("open"), "gid", "left").join(neighbours("center"), "gid", "left")
        first = F.col("open").isNull() | (F.col("place") < F.col("open.place_there"))
        state = (F.when(F.col("state") != "open", F.col("state")).when(F.col("center").isNotNull(), "closed")
                 .when(first, "center").otherwise("open"))
        nodes = seen.select("gid", "n_docs", "place", state.alias("state")).checkpoint()
    own = F.col("state") == "center"
    placed = nodes.join(neighbours("center"), "gid", "left").select(
        "gid", "n_docs", F.when(own, F.col("gid")).otherwise(F.col("center.place_there.id")).alias("center_id"),
        F.when(own, F.lit(groups.n)).otherwise(F.col("center.agreements")).alias("agreements"))
    totals = placed.groupBy("center_id").agg(F.sum("n_docs").cast("long").alias("cluster_size"))
    signed = groups.members.join(placed.join(totals, "center_id"), "gid").select(
        "doc_id", "center_id", lsh.similarity_of("agreements", groups.n), "cluster_size")
    return signed.unionByName(groups.unsigned.select(
        "doc_id", F.col("doc_id").alias("center_id"), F.lit(1.0).alias("similarity"), F.lit(1).cast("long").alias("cluster_size")))
