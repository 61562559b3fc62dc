"""A stored index of signature bands, to which each batch of arrivals is added.

Arrivals with equal signatures form a group, known by a digest of the
signature.  The index keeps the bands and the signature of each group, the
matches between groups, and each group's arrivals.  Every table lies in folders
by a hash of its key, so a batch reads only the folders that hold keys of its
own.  Each batch writes folders of its own too: a repeated batch replaces them,
and rows of an unfinished batch are not seen by the next one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import lsh
from neardup.operators.alerts import matches_in_reach
from neardup.session import saved

# Folders of each table. More of them let a small batch read less, and leave more files.
FOLDERS = 64


@dataclass
class KeyedTable:
    """Rows under ``path``, in folders by the batch that wrote them and by a hash of ``key``."""

    path: str
    key: str
    schema: str
    folders: int = FOLDERS

    def _folder(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.folders)).cast("int")

    def write(self, rows: DataFrame, batch: int) -> None:
        (rows.withColumn("folder", self._folder(self.key)).repartition("folder").write.mode("overwrite")
         .partitionBy("folder").parquet(f"{self.path}/batch={batch}"))

    def of(self, keys: DataFrame, last: int) -> DataFrame:
        """Rows of the batches up to ``last`` whose key is in the column ``key`` of ``keys``."""
        wanted = keys.select(F.col("key").alias(self.key)).distinct()
        touched = [r[0] for r in wanted.select(self._folder(self.key)).distinct().collect()]  # at most one for each folder
        spark = keys.sparkSession
        if last < 0:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, folder int, batch long").parquet(self.path)
        rows = rows.where((F.col("batch") <= last) & F.col("folder").isin(touched)).drop("folder", "batch")
        return rows.join(wanted, self.key, "left_semi")


class BandIndex:
    """The index under ``path``; ``threshold`` and the signature length ``n`` stay the same for all its batches."""

    def __init__(self, path: str, n: int = params.N, threshold: float = params.THRESHOLD, folders: int = FOLDERS):
        self.n, self.threshold = n, threshold
        self.bands = KeyedTable(f"{path}/bands", "band", "band long, gid string", folders)
        self.groups = KeyedTable(f"{path}/groups", "gid", "gid string, signature array<int>", folders)
        self.matches = KeyedTable(f"{path}/matches", "src", "src string, dst string, agreements int", folders)
        self.arrivals = KeyedTable(f"{path}/arrivals", "gid", "gid string, aid string, doc_id string, ingested_at timestamp", folders)

    def add(self, arrivals: DataFrame, batch: int) -> DataFrame:
        """Add a batch of ``arrival_id, doc_id, ingested_at, signature``; the arrivals that no earlier batch holds.

        Batches are numbered from 0. Arrivals without a signature match nothing and are left out.
        """
        rows = saved(arrivals.where("signature is not null").select(
            F.md5(F.array_join("signature", ",")).alias("gid"), F.col("arrival_id").alias("aid"), "doc_id", "ingested_at",
            "signature").dropDuplicates(["aid"]), "arrivals")
        keys = rows.select(F.col("gid").alias("key"))
        fresh = saved(rows.join(self.arrivals.of(keys, batch - 1), "aid", "left_anti"), "fresh-arrivals")
        self.add_groups(fresh.select("gid", "signature"), batch)
        self.arrivals.write(fresh.drop("signature"), batch)
        return fresh.drop("signature")

    def add_groups(self, rows: DataFrame, batch: int) -> None:
        """Add the groups of ``gid, signature`` rows that no earlier batch holds, with their bands and matches."""
        known = self.groups.of(rows.select(F.col("gid").alias("key")), batch - 1)
        new = saved(rows.dropDuplicates(["gid"]).join(known, "gid", "left_anti"), "new-groups")
        self.groups.write(new, batch)
        self._match(new, batch)

    def _match(self, new: DataFrame, batch: int) -> None:
        """Match new groups with each other and with those of earlier batches, through shared bands."""
        n_bands = params.lossless_bands(self.n, self.threshold)
        bands = saved(lsh.band_rows(new, self.n, n_bands, "gid").select(F.xxhash64("band_idx", "band").alias("band"), "gid"), "new-bands")
        self.bands.write(bands, batch)
        known = self.bands.of(bands.select(F.col("band").alias("key")), batch - 1).unionByName(bands)
        pairs = bands.withColumnRenamed("gid", "a").join(known.withColumnRenamed("gid", "b"), "band").where("a != b")
        # Two new groups meet from both sides; one is enough.
        mine = new.select(F.col("gid").alias("b"), F.lit(True).alias("both_new"))
        pairs = saved(pairs.select("a", "b").distinct().join(mine, "b", "left").where("both_new is null or a < b").select("a", "b"), "pairs")
        signatures = self.groups.of(pairs.select(F.explode(F.array("a", "b")).alias("key")), batch)
        scored = lsh.score_pairs(pairs, signatures.withColumnRenamed("gid", "id"))
        found = scored.where(F.col("agreements") >= params.min_agreements(self.n, self.threshold))
        ends = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
        self.matches.write(found.select(ends.alias("e"), "agreements").select("e.*", "agreements"), batch)

    def reach(self, changed: DataFrame, batch: int) -> DataFrame:
        """``src, dst, agreements``: all matches of the groups in ``gid`` and of their neighbours, each group itself included."""
        own = changed.select(F.col("gid").alias("key")).distinct()
        near = self.matches.of(own, batch).select(F.col("dst").alias("key"))
        asked = saved(own.union(near).distinct(), "asked-groups")
        return saved(self.matches.of(asked, batch).unionByName(
            asked.select(F.col("key").alias("src"), F.col("key").alias("dst"), F.lit(self.n).alias("agreements"))), "reach")

    def changed_alerts(self, fresh: DataFrame, batch: int) -> DataFrame:
        """First earlier matches (see ``alerts.first_earlier_matches``) that the fresh arrivals of a batch bring.

        Those are the matches of the fresh arrivals, and those of earlier ones that a fresh one now comes before.
        """
        reach = self.reach(fresh, batch)
        members = saved(self.arrivals.of(reach.select(F.col("dst").alias("key")), batch), "members")
        found = matches_in_reach(reach, members, self.n)
        ids = fresh.select("aid")
        return found.join(ids.withColumnRenamed("aid", "arrival_id"), "arrival_id", "left_semi").unionByName(
            found.join(ids.withColumnRenamed("aid", "match_arrival_id"), "match_arrival_id", "left_semi")).dropDuplicates(["arrival_id"])
