"""Connected components of a match graph, by alternating large-star and small-star.

The algorithm of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014) rewrites the edge set until every component is a star
around its least node.  Each step is a ``groupBy`` (a per-node minimum,
combined map-side, so a hub of huge degree costs one row per task) and a
join back to the edges; rounds grow with the logarithm of the component
size, not its diameter, so long chains of near copies converge quickly.
Every round is checkpointed to the cluster's checkpoint folder, which cuts the
lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.session import checkpoint_root


def _undirected(pairs: DataFrame) -> DataFrame:
    p = pairs.where(F.col("u") != F.col("v"))
    both = p.unionByName(p.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _undirected(out)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    to_min = low.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = m.select("u", F.col("m").alias("v"))
    return _undirected(to_min.unionByName(self_to_min))


def _fingerprint(e: DataFrame):
    row = e.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).collect()[0]
    return row["n"], row["h"]


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node with an edge: label is its component's least node.

    ``edges`` holds ``(a, b)`` pairs; direction and repeats do not matter.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = _undirected(edges.select(F.col("a").alias("u"), F.col("b").alias("v"))).checkpoint()
    last, now = None, _fingerprint(e)
    while now != last:
        e = _small_star(_large_star(e)).checkpoint()
        last, now = now, _fingerprint(e)
    return (e.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("mv"))
            .select("node", F.least("node", "mv").alias("label")))
