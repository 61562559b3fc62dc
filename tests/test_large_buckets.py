"""Families of many near copies share buckets, which are joined in blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from neardup.operators import lsh

BANDS, ROWS = 20, 5


def _family(n: int, seed: int) -> np.ndarray:
    """Signatures made up by changing a few positions of one."""
    rng = np.random.default_rng(seed)
    return np.where(rng.random((n, BANDS * ROWS)) < 0.15, rng.integers(0, 50, (n, BANDS * ROWS)), 7)


def _table(spark, signatures: np.ndarray, first: int = 0):
    return spark.createDataFrame([(f"{first + i:05}", s.tolist()) for i, s in enumerate(signatures)], "id string, signature array<int>").repartition(4)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal bands of every two signatures."""
    return sum((a[:, None, i: i + ROWS] == b[None, :, i: i + ROWS]).all(axis=2).astype(int) for i in range(0, BANDS * ROWS, ROWS))


@pytest.mark.parametrize("block", [150, 4096])
def test_pairs_of_a_family(spark, block):
    signatures = _family(2000, 1)
    shared = np.triu(_shared(signatures, signatures), 1)
    found = lsh.bucket_pairs(_table(spark, signatures), None, block=block).select(
        F.col("a").cast("int"), F.col("b").cast("int"), "n_shared").toPandas().to_numpy()
    assert len(found) == np.count_nonzero(shared)
    assert (shared[found[:, 0], found[:, 1]] == found[:, 2]).all()


def test_pairs_of_two_tables(spark):
    """One side of the buckets is large, the other one small."""
    a, b = _family(900, 2), _family(40, 3)
    shared = _shared(a, b)
    found = lsh.bucket_pairs(_table(spark, a), _table(spark, b, 1000), block=100).collect()
    assert len(found) == np.count_nonzero(shared)
    assert all(shared[int(r.a), int(r.b) - 1000] == r.n_shared for r in found)


def test_no_block_holds_a_whole_bucket(spark):
    rows = spark.range(5000).select(F.lit(20).alias("layout"), F.lit(0).alias("band_idx"), F.lit(1).cast("long").alias("bkey"), F.col("id").alias("a"))
    large = rows.groupBy(*lsh.BUCKET).agg(F.count("*").alias("n_a")).withColumn("n_b", F.col("n_a"))
    sizes = [r["count"] for r in lsh._in_blocks(rows, large, "a", "b", 500).groupBy("block_a", "block_b").count().collect()]
    assert len(sizes) == 100 and max(sizes) < 700
