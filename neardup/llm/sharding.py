"""Shards of nearly equal bytes by a k-d tree over document metadata.

All documents form one cell.  Every cell is split at the weighted median of its
widest dimension, weighted by bytes, until there are as many cells as shards.
The median is found digit by digit: a cell's range is cut into 65,536 steps whose
bytes are summed up, and only the step that holds the median is cut further, by
text and then by document. So no cell is sorted or held in one task.

The dimensions follow from the text alone, so equal texts share a shard, unless
a group of them is so large that shards would become uneven.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup.plans.context import read_table
from neardup.session import scratch_path

LEVELS = 3
DIMENSIONS = ["size", "wide_bytes", "text_crc32"]
# A group of equal texts is split if keeping it whole could shift a cut by more than this share of a shard.
WHOLE_GROUP_SHARE = 0.005
_DIGIT = 1 << 16


def _choice(cell: Column, options: dict[int, Column], default: Column) -> Column:
    return reduce(lambda found, kv: F.when(cell == kv[0], kv[1]).otherwise(found), options.items(), default)


def _cells(rows: DataFrame, cell: Column) -> dict[int, tuple[Column, int]]:
    """For each cell its first digit, a step along its widest dimension, and its bytes.

    The widest dimension spans the largest share of its range over all documents.
    """
    ends = [f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max))]
    found = rows.groupBy(cell.alias("cell")).agg(F.sum("size").alias("bytes"), *ends).collect()
    span = {d: max(1, max(r[f"high_{d}"] for r in found) - min(r[f"low_{d}"] for r in found)) for d in DIMENSIONS if found}
    out = {}
    for r in found:
        widest = max(DIMENSIONS, key=lambda d: (r[f"high_{d}"] - r[f"low_{d}"]) / span[d])
        low, width = r[f"low_{widest}"], r[f"high_{widest}"] - r[f"low_{widest}"] + 1
        out[r.cell] = F.floor((F.col(widest) - low) * _DIGIT / width), r.bytes
    return out


def _split(rows: DataFrame, cell: Column, tolerance: float) -> Column:
    """Is a row beyond the weighted median of its cell?"""
    cells = _cells(rows, cell)
    if not cells:
        return F.lit(False)
    document = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32))
    digits = [_choice(cell, {c: step for c, (step, _) in cells.items()}, F.lit(0).cast("long"))]
    digits += [d for v in (F.col("text_crc32"), document) for d in (F.shiftright(v, 16), v.bitwiseAND(F.lit(_DIGIT - 1)))]
    prefix: dict[int, list[int]] = {c: [] for c in cells}
    below = dict.fromkeys(cells, 0)
    beyond: dict[int, Column] = {}
    for depth, digit in enumerate(digits):
        at_cut = [(cell == c) & reduce(Column.__and__, [d == p for d, p in zip(digits, prefix[c])], F.lit(True))
                  for c in prefix if c not in beyond]
        sums = rows.where(reduce(Column.__or__, at_cut)).groupBy(cell.alias("cell"), digit.alias("digit")).agg(F.sum("size").alias("size"))
        running = sums.withColumn("upto", F.sum("size").over(Window.partitionBy("cell").orderBy("digit")))
        wanted = _choice(F.col("cell"), {c: F.lit(size / 2 - below[c]) for c, (_, size) in cells.items()}, F.lit(0.0))
        for r in running.where(F.col("upto") >= wanted).groupBy("cell").agg(F.min(F.struct("digit", "size", "upto")).alias("m")).select("cell", "m.*").collect():
            c, half = r.cell, cells[r.cell][1] / 2
            prefix[c].append(r.digit)
            before, after = below[c] + r.upto - r.size, below[c] + r.upto
            # Only the last two digits part equal texts.
            if depth == len(digits) - 1 or r.size <= tolerance:
                cut, place = F.struct(*[F.lit(p) for p in prefix[c]]), F.struct(*digits[: depth + 1])
                beyond[c] = place > cut if after - half <= half - before else place >= cut
            below[c] = before
        if len(beyond) == len(prefix):
            break
    return _choice(cell, beyond, F.lit(False))


def shard(docs: DataFrame, levels: int = LEVELS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row, in ``2 ** levels`` shards.

    ``size`` is the text's bytes and one more, also for a null text, and
    ``slot`` numbers a shard's rows from 0. Repeated rows are kept and share a shard.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = scratch_path(spark, "shard-metadata")
    docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                (F.octet_length(text) - F.length(text)).cast("long").alias("wide_bytes"),
                F.crc32(text.cast("binary")).alias("text_crc32"),
                F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tolerance = WHOLE_GROUP_SHARE * total / 2**levels
    rows = rows.withColumn("cell", F.lit(0))
    for _ in range(levels):  # written each time, since a plan that nests all cuts would outgrow the data
        path = scratch_path(spark, "cells")
        rows.withColumn("cell", F.col("cell") * 2 + _split(rows, F.col("cell"), tolerance).cast("int")).write.parquet(path)
        rows = spark.read.parquet(path)
    # The row number holds the task that wrote the row: slots count within a task, after those of earlier tasks.
    placed = rows.withColumns({"shard": F.col("cell"), "task": F.shiftright("row", 33)})
    parts = placed.groupBy("shard", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("shard", "task").orderBy("row")) - 1
    return placed.withColumn("within", within).join(ahead, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("within") + F.col("ahead")).cast("long").alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of all documents, of nearly equal bytes."""
    shards = shard(read_table(spark, tables_dir, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
