"""Streaming jobs over several batches and a restart, against plain Python over the whole log."""

import collections
import datetime
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from neardup.streaming import clusters
from neardup.streaming.bandindex import KeyedTable
from neardup.streaming.packing import LISTING_SCHEMA


@pytest.fixture(scope="module")
def log(small_dir):
    return pq.read_table(os.path.join(small_dir, "articles.parquet"))


def _days(rows, time):
    found = collections.defaultdict(list)
    for r in rows:
        found[r[time].date(), r["collection"]].append(r)
    return {key: (len(day), len({r["doc_id"] for r in day}), sum(r["text"] is None for r in day)) for key, day in found.items()}


def _clusters(spark, path):
    return sorted(tuple(r.members) for r in clusters.read_clusters(spark, path).collect())


def test_a_batch_reads_only_the_folders_of_its_keys(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), "key", "key string, n int", folders=16)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(200)], table.schema)
    for batch in range(3):
        table.write(rows.where(F.col("n") % 3 == batch), batch)
    wanted = spark.createDataFrame([("k4",), ("k5",)], "key string")
    own = {r[0] for r in wanted.select(F.pmod(F.xxhash64("key"), F.lit(16))).collect()}
    for file in (tmp_path / "table").glob("batch=*/folder=*/*.parquet"):
        if int(file.parent.name.removeprefix("folder=")) not in own:
            file.write_bytes(b"made up, to show that nobody reads it")
    assert [tuple(r) for r in table.of(wanted, last=1).collect()] == [("k4", 4)]  # k5 is in a later batch
