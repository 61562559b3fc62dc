"""Near-duplicate clusters kept current while versions and removals of documents stream in.

Documents with equal signatures form a group.  The band index finds which
groups match; that depends on their signatures alone, so it stays true for
good.  What changes is which documents a group holds: a new version moves its
document to another group, and a removal takes it out.  A batch therefore adds
its new signatures to the index, notes who joined and left which group, and
writes anew only the clusters of those groups and their neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup import params
from neardup.functions.signature import minhash_signature
from neardup.session import saved
from neardup.streaming.bandindex import FOLDERS, BandIndex, KeyedTable
from neardup.streaming.jobs import StreamPaths, run_batches


class StoredClusters:
    """Current versions, group members and band index under ``path``; batches are numbered from 0."""

    def __init__(self, path: str, k: int = params.K, n: int = params.N, seed: int = params.SEED,
                 threshold: float = params.THRESHOLD, folders: int = FOLDERS):
        self.k, self.n, self.seed = k, n, seed
        self.index = BandIndex(f"{path}/index", n, threshold, folders)
        self.versions = KeyedTable(f"{path}/versions", "doc_id", "doc_id string, gid string, "
                                   "version struct<ingested_at: timestamp, removed: boolean, text: string>", folders)
        self.members = KeyedTable(f"{path}/members", "gid", "gid string, doc_id string, present boolean, changed_in long", folders)

    def _changed(self, rows: DataFrame, batch: int) -> DataFrame:
        """``doc_id, version, signature, gid, old_gid`` of documents with a new current version; a removed one has no ``gid``.

        The latest version counts; at one instant a removal comes after texts, and a greater text after a lesser one.
        """
        version = F.struct("ingested_at", F.col("text").isNull().alias("removed"), "text")
        newest = saved(rows.groupBy("doc_id").agg(F.max(version).alias("version")), "newest-versions")
        stored = self.versions.of(newest.select(F.col("doc_id").alias("key")), batch - 1)
        before = stored.groupBy("doc_id").agg(F.max(F.struct("version", "gid")).alias("before"))
        later = newest.join(before, "doc_id", "left").where("before is null or version > before.version")
        signed = saved(later.withColumn("signature", minhash_signature("version.text", self.k, self.n, self.seed)), "signed-versions")
        # A text without a signature is a group of its own.
        group = F.coalesce(F.md5(F.array_join("signature", ",")), F.concat(F.lit("alone "), "doc_id"))
        return signed.select("doc_id", "version", "signature", F.when(~F.col("version.removed"), group).alias("gid"),
                             F.col("before.gid").alias("old_gid"))

    def update(self, rows: DataFrame, batch: int) -> DataFrame:
        """Take in a batch of the log; ``gid, members`` of every cluster that may have changed, null if its group is empty now."""
        changed = self._changed(rows, batch)
        self.versions.write(changed.select("doc_id", "gid", "version"), batch)
        self.index.add_groups(changed.where("gid is not null and signature is not null").select("gid", "signature"), batch)
        moves = F.explode(F.array(F.struct(F.col("old_gid").alias("gid"), F.lit(False).alias("present")),
                                  F.struct("gid", F.lit(True).alias("present")))).alias("move")
        moved = changed.where("not (gid <=> old_gid)").select("doc_id", moves).where("move.gid is not null")
        moved = saved(moved.select("move.gid", "doc_id", "move.present", F.lit(batch).cast("long").alias("changed_in")), "moved-documents")
        self.members.write(moved, batch)
        reach = self.index.reach(moved, batch)
        held = self.members.of(reach.select(F.col("dst").alias("key")), batch).groupBy(F.col("gid").alias("dst"), "doc_id").agg(
            F.max_by("present", "changed_in").alias("present")).where("present")
        clusters = reach.join(held, "dst", "left").groupBy(F.col("src").alias("gid")).agg(
            F.array_sort(F.collect_list("doc_id")).alias("members"),
            F.bool_or((F.col("src") == F.col("dst")) & F.col("doc_id").isNotNull()).alias("in_use"))
        return clusters.select("gid", F.when(F.col("in_use"), F.col("members")).alias("members"))


def run_clusters(log: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the cluster table under ``paths.output`` current; what later batches need lies under ``paths.side``."""
    stored = StoredClusters(paths.side)

    def write(batch: DataFrame, batch_id: int) -> None:
        stored.update(batch, batch_id).write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")

    return run_batches(log, write, paths, available_now)


def read_clusters(spark: SparkSession, path: str) -> DataFrame:
    """``(members)``: the distinct clusters after the latest batch."""
    latest = spark.read.parquet(path).groupBy("gid").agg(F.max_by("members", "batch").alias("members"))
    return latest.where("members is not null").select("members").distinct()
