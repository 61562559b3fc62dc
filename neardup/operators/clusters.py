"""Clusters: each document together with the documents it matches.

A cluster is the closed neighbourhood ``{d} ∪ matches(d)`` of a document, with
no transitive closure, so clusters may overlap or nest.  The job's result is
the set of distinct clusters, members sorted by code point.

Everything is computed on signature groups and expanded to documents at the
end: the neighbourhood of a document is the union of the groups in the
neighbourhood of its group.  Distinct group neighbourhoods give distinct
document clusters, because groups partition the documents, and subset and
overlap relations between clusters are the same on groups as on documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.operators.signatures import SignatureGroups
from neardup.session import saved


def group_edges(group_matches: DataFrame) -> DataFrame:
    """Both directions of every matching group pair: ``(src, dst)``."""
    e = group_matches.select("a", "b")
    return (e.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(e.select(F.col("b").alias("src"), F.col("a").alias("dst"))))


def group_neighborhoods(groups: SignatureGroups, group_matches: DataFrame) -> DataFrame:
    """``(gid, gids)``: each group's closed neighbourhood as a sorted array of group ids."""
    selfs = groups.groups.select(F.col("gid").alias("src"), F.col("gid").alias("dst"))
    edges = group_edges(group_matches).unionByName(selfs)
    return edges.groupBy(F.col("src").alias("gid")).agg(F.array_sort(F.collect_set("dst")).alias("gids"))


def _expand_gid_sets(keyed: DataFrame, key: str, groups: SignatureGroups) -> DataFrame:
    """``(key, members)``: document members of each set of group ids."""
    exploded = keyed.select(F.col(key).alias("_key"), F.explode("gids").alias("gid"))
    return (exploded.join(groups.members, "gid")
            .groupBy("_key").agg(F.array_sort(F.collect_list("doc_id")).alias("members"))
            .withColumnRenamed("_key", key))


def document_neighborhoods(groups: SignatureGroups, group_matches: DataFrame) -> DataFrame:
    """``(doc_id, members, n_members)``: every document with its sorted closed neighbourhood."""
    nb = group_neighborhoods(groups, group_matches)
    per_group = _expand_gid_sets(nb, "gid", groups)
    signed = groups.members.join(per_group, "gid").select("doc_id", "members")
    unsigned = groups.unsigned.select("doc_id", F.array(F.col("doc_id")).alias("members"))
    return signed.unionByName(unsigned).withColumn("n_members", F.size("members").cast("long"))


@dataclass
class ClusterSet:
    """Distinct clusters of signed documents, on groups and on documents.

    * ``clusters``: ``cid, gids, n_groups, members, size`` where ``cid`` is the
      least group generating the cluster, so it is unique without hashing.
    * ``generated``: ``gid, cid``: the cluster each group's neighbourhood is.
    * ``unsigned``: ``doc_id`` of documents without signature (singletons).
    """

    clusters: DataFrame
    generated: DataFrame
    unsigned: DataFrame

    def members(self) -> DataFrame:
        """``(members)`` of every cluster, documents without signature as singletons."""
        return (self.clusters.select("members")
                .unionByName(self.unsigned.select(F.array(F.col("doc_id")).alias("members"))))

    def group_membership(self) -> DataFrame:
        """``(cid, gid)`` for every group in every cluster."""
        return self.clusters.select("cid", F.explode("gids").alias("gid"))


def cluster_set(groups: SignatureGroups, group_matches: DataFrame) -> ClusterSet:
    nb = saved(group_neighborhoods(groups, group_matches), "group-neighborhoods")
    distinct = saved(nb.groupBy("gids").agg(F.min("gid").alias("cid")), "distinct-neighborhoods")
    generated = saved(nb.join(distinct, "gids").select("gid", "cid"), "generated-clusters")
    docs = _expand_gid_sets(distinct, "cid", groups)
    clusters = (distinct.join(docs, "cid")
                .select("cid", "gids", F.size("gids").cast("long").alias("n_groups"), "members",
                        F.size("members").cast("long").alias("size")))
    return ClusterSet(saved(clusters, "clusters"), generated, groups.unsigned)


def distinct_clusters(groups: SignatureGroups, group_matches: DataFrame) -> DataFrame:
    """``(members)``: distinct document clusters, members sorted by code point."""
    return cluster_set(groups, group_matches).members()


def cluster_size_histogram(clusters: DataFrame) -> DataFrame:
    return (clusters.groupBy(F.size("members").cast("long").alias("size"))
            .agg(F.count("*").alias("n_clusters")))


def nested_cluster_ids(cs: ClusterSet) -> DataFrame:
    """``(inner, outer)`` cluster ids where inner is a strict subset of outer.

    A cluster is the neighbourhood N[x] of the groups x generating it, and
    N[x] ⊂ N[y] needs y ∈ N[x]; so the only possible outers of a cluster are
    the clusters generated by its own member groups, and only larger ones.
    Each candidate is checked by looking up the inner's groups in the outer's
    membership: work proportional to the inner's size per candidate, with no
    pairs of clusters formed around a shared member.
    """
    mem = cs.group_membership()
    sizes = cs.clusters.select("cid", "n_groups")
    cand = (mem.select(F.col("cid").alias("inner"), "gid")
            .join(cs.generated.select("gid", F.col("cid").alias("outer")), "gid")
            .where(F.col("inner") != F.col("outer"))
            .select("inner", "outer").distinct()
            .join(sizes.select(F.col("cid").alias("inner"), F.col("n_groups").alias("n_inner")), "inner")
            .join(sizes.select(F.col("cid").alias("outer"), F.col("n_groups").alias("n_outer")), "outer")
            .where(F.col("n_outer") > F.col("n_inner")))
    probes = cand.join(mem.select(F.col("cid").alias("inner"), "gid"), "inner")
    found = probes.join(mem.select(F.col("cid").alias("outer"), "gid"), ["outer", "gid"], "left_semi")
    counted = found.groupBy("inner", "outer", "n_inner").agg(F.count("*").alias("hits"))
    return counted.where(F.col("hits") == F.col("n_inner")).select("inner", "outer")


def nested_clusters(cs: ClusterSet) -> DataFrame:
    """``(inner, outer)`` member arrays of nested cluster pairs."""
    ids = cs.clusters.select("cid", "members")
    return (nested_cluster_ids(cs)
            .join(ids.select(F.col("cid").alias("inner"), F.col("members").alias("inner_m")), "inner")
            .join(ids.select(F.col("cid").alias("outer"), F.col("members").alias("outer_m")), "outer")
            .select(F.col("inner_m").alias("inner"), F.col("outer_m").alias("outer")))


def maximal_clusters(cs: ClusterSet) -> DataFrame:
    """``(members, n_members)``: clusters that are no strict subset of another."""
    inner = nested_cluster_ids(cs).select(F.col("inner").alias("cid")).distinct()
    kept = cs.clusters.join(inner, "cid", "left_anti").select("members")
    singles = cs.unsigned.select(F.array(F.col("doc_id")).alias("members"))
    return kept.unionByName(singles).withColumn("n_members", F.size("members").cast("long"))


def overlapping_clusters(cs: ClusterSet, groups: SignatureGroups) -> DataFrame:
    """``(cluster_a, cluster_b, n_shared)``: clusters sharing members, neither inside the other.

    Pairs are formed per shared group; every such pair is either in the result
    or nested, so the work follows the size of the answer.  ``n_shared``
    counts shared documents (the sizes of the shared groups).
    """
    mem = cs.group_membership().join(groups.groups.select("gid", "n_docs"), "gid")
    pairs = (mem.select(F.col("cid").alias("ca"), "gid", "n_docs")
             .join(mem.select(F.col("cid").alias("cb"), "gid"), "gid")
             .where(F.col("ca") < F.col("cb"))
             .groupBy("ca", "cb").agg(F.sum("n_docs").cast("long").alias("n_shared")))
    info = cs.clusters.select("cid", "members", "size")
    joined = (pairs.join(info.select(F.col("cid").alias("ca"), F.col("members").alias("ma"),
                                     F.col("size").alias("sa")), "ca")
              .join(info.select(F.col("cid").alias("cb"), F.col("members").alias("mb"),
                                F.col("size").alias("sb")), "cb")
              .where((F.col("n_shared") < F.col("sa")) & (F.col("n_shared") < F.col("sb"))))
    first = F.col("ma") < F.col("mb")
    return joined.select(F.when(first, F.col("ma")).otherwise(F.col("mb")).alias("cluster_a"),
                         F.when(first, F.col("mb")).otherwise(F.col("ma")).alias("cluster_b"),
                         "n_shared")
