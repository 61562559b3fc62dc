"""How tightly duplicate groups hold together: counts of document triples that match in full or in part.

Documents with equal signatures count through the size of their signature
group, so copies are never listed.  Triples over three signature groups are
triangles of the match graph.  Each edge points to its end with more matches,
which leaves every group with few outgoing edges however large a hub is, and a
triangle is then a shared end of the outgoing edges of two matching groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.operators.clusters import group_edges
from neardup.operators.components import component_labels
from neardup.operators.signatures import SignatureGroups
from neardup.session import saved


def _triangles(edges: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(gid, n)``: triples of documents over three signature groups that all match, at one of those groups."""
    degrees = edges.groupBy(F.col("src").alias("gid")).agg(F.count("*").alias("degree")).join(sizes, "gid")
    rank = F.struct("degree", "gid")
    src = degrees.select(F.col("gid").alias("src"), rank.alias("src_rank"), F.col("n_docs").alias("n_src"))
    dst = degrees.select(F.col("gid").alias("dst"), rank.alias("dst_rank"), F.col("n_docs").alias("n_dst"))
    up = saved(edges.join(src, "src").join(dst, "dst").where("src_rank < dst_rank").select("src", "dst", "n_src", "n_dst"), "ranked-matches")
    # The size stands before the id, so that plain strings can be intersected.
    above = up.groupBy("src").agg(F.collect_list(F.concat_ws(" ", "n_dst", "dst")).alias("above"))
    shared = up.join(above, "src").join(above.select(F.col("src").alias("dst"), F.col("above").alias("above_dst")), "dst")
    third = F.aggregate(F.array_intersect("above", "above_dst"), F.lit(0).cast("long"),
                        lambda total, x: total + F.substring_index(x, " ", 1).cast("long"))
    return shared.select(F.col("src").alias("gid"), (F.col("n_src") * F.col("n_dst") * third).alias("n"))


def group_cohesion(groups: SignatureGroups, matches: DataFrame) -> DataFrame:
    """``(group_id, n_docs, n_matches, n_closed, n_open, closed_share)`` of each connected group of two or more documents.

    ``n_closed`` counts sets of three documents that all match each other, ``n_open`` those of which exactly two pairs
    match. ``closed_share`` is 1 where every match of a match is a match too, and null in groups of two.
    """
    sizes = groups.groups.select("gid", "n_docs")
    edges = group_edges(matches)
    reach = edges.join(sizes.withColumnRenamed("gid", "dst"), "dst").groupBy(F.col("src").alias("gid")).agg(F.sum("n_docs").alias("reach"))
    labels = component_labels(matches).withColumnRenamed("node", "gid")
    # Matches of each document: the others of its own signature group, and all of the groups around it.
    each = sizes.join(reach, "gid", "left").fillna(0, ["reach"]).withColumn("degree", F.expr("n_docs - 1 + reach"))
    each = each.join(_triangles(edges, sizes).groupBy("gid").agg(F.sum("n").alias("across")), "gid", "left").join(labels, "gid", "left")
    total = each.groupBy(F.coalesce("label", "gid").alias("group_id")).agg(
        F.sum("n_docs").alias("n_docs"), F.expr("sum(n_docs * degree) div 2").alias("n_matches"),
        F.expr("sum(n_docs * (n_docs - 1) div 2 * (n_docs - 2) div 3 + n_docs * (n_docs - 1) div 2 * reach + coalesce(across, 0))").alias("n_closed"),
        F.expr("sum(n_docs * (degree * (degree - 1) div 2))").alias("n_paths"))
    # Two matches of one document are a path. A closed triple holds three of them, an open one holds one.
    return total.where("n_docs > 1").select("group_id", "n_docs", "n_matches", "n_closed", F.expr("n_paths - 3 * n_closed").alias("n_open"),
                                            F.expr("3 * n_closed / nullif(n_paths, 0)").alias("closed_share"))
