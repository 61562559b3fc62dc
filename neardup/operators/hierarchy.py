"""The levels at which documents join, for all similarity thresholds at once.

Clustering once for every threshold would repeat most of the work.  Instead the
range of levels is cut into eight parts, and each part into eight again, in a
search that all documents make together.  Each link goes to the part that holds
its level.  There, what the links of the parts above connect is one node, known
by its least id.  Components at the seven borders between parts are found in
one go, so three rounds of components do for up to 64 levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.operators.components import component_labels
from neardup.session import saved

PARTS = 8


def _labels(links: DataFrame) -> DataFrame:
    """``(floor, id, label)``: components of the links of each ``floor`` on its own."""
    ends = [F.struct("floor", F.col(end).alias("id")).alias(end) for end in ("a", "b")]
    return component_labels(links.select(*ends)).select("node.floor", "node.id", F.col("label.id").alias("label"))


def joining_levels(links: DataFrame, least: int, most: int) -> DataFrame:
    """``(id, joined_id, level)`` for every id that links lead from to a lesser one.

    ``links`` holds ``(a, b, level)`` with levels from ``least`` to ``most``. ``level`` of a row is the highest one at
    which the links of that level and above connect the id with a lesser one; ``joined_id`` is the least of these.
    """
    width = 1
    while width <= most - least:
        width *= PARTS
    # A link's part of the search starts at the level ``floor`` and has ``width`` levels.
    links = saved(links.select(F.lit(least).alias("floor"), "a", "b", "level"), "links")
    while width > 1:
        width //= PARTS
        parted = links.withColumn("part", F.floor((F.col("level") - F.col("floor")) / width).cast("int"))
        borders = F.explode(F.sequence(F.lit(1), "part"))
        above = parted.where("part > 0").select("a", "b", "floor", borders.alias("border"))
        labels = saved(_labels(above.withColumn("floor", F.col("floor") + F.col("border") * width)), "labels")
        links = parted.withColumn("floor", F.col("floor") + F.col("part") * width)
        for end in ("a", "b"):
            found = labels.select((F.col("floor") - width).alias("floor"), F.col("id").alias(end), "label")
            links = links.join(found, ["floor", end], "left").withColumn(end, F.coalesce("label", end)).drop("label")
        links = saved(links.where("a != b").groupBy("floor", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(
            F.max("level").alias("level")), "links")
    return _labels(links).where("id != label").select("id", F.col("label").alias("joined_id"), F.col("floor").alias("level"))
