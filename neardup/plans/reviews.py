"""Duplicate groups prepared for people: representatives, origins and clusters around centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup.operators.centers import center_clusters
from neardup.operators.cohesion import group_cohesion
from neardup.plans import context
from neardup.plans.duplicates import duplicate_groups


def cluster_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text, group_size, n_collections, spread)``: the document kept of each duplicate group.

    ``spread`` counts the group's documents in each collection, to show what a
    deletion would touch. Documents without a collection come last in it.
    """
    docs = context.corpus(spark, tables_dir)
    groups = duplicate_groups(context.matching(docs)).where("group_size > 1")
    counts = groups.join(docs.select("doc_id", "collection"), "doc_id").groupBy("group_id", "collection").agg(
        F.count("*").alias("n_docs"))
    entry = F.struct(F.col("collection").isNull().alias("unknown"), "collection", "n_docs")
    spread = counts.groupBy(F.col("group_id").alias("doc_id")).agg(
        F.sum("n_docs").alias("group_size"), F.count("collection").alias("n_collections"),
        F.sort_array(F.collect_list(entry)).alias("entries"))
    return docs.select("doc_id", "text").join(spread, "doc_id").select(
        "doc_id", "text", "group_size", "n_collections",
        F.transform("entries", lambda e: F.struct(e["collection"].alias("collection"), e["n_docs"].alias("n_docs"))).alias("spread"))


def story_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, group_id, collection, origin_id, origin_collection, delay_hours)`` of every duplicated document.

    The origin is the group's document that was published first. Groups
    without any publication time have none.
    """
    docs = context.corpus(spark, tables_dir)
    groups = duplicate_groups(context.matching(docs)).where("group_size > 1").select("doc_id", "group_id")
    copies = groups.join(docs.select("doc_id", "collection", "published_at"), "doc_id")
    dated = F.when(F.col("published_at").isNotNull(), F.struct("published_at", "doc_id", "collection"))
    origins = copies.groupBy("group_id").agg(F.min(dated).alias("origin"))
    delay = F.unix_micros("published_at") - F.unix_micros("origin.published_at")
    return copies.join(origins, "group_id").select(
        "doc_id", "group_id", "collection", F.col("origin.doc_id").alias("origin_id"),
        F.col("origin.collection").alias("origin_collection"), (delay / 3.6e9).alias("delay_hours"))


def disjoint_center_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, center_id, similarity, cluster_size)``: each document in one cluster, whose centre it matches."""
    m = context.matching(context.corpus(spark, tables_dir))
    return center_clusters(m.groups, m.matches)


def duplicate_group_cohesion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(group_id, n_docs, n_matches, n_closed, n_open, closed_share)``: tight groups against chains of drifting copies."""
    m = context.matching(context.corpus(spark, tables_dir))
    return group_cohesion(m.groups, m.matches)
