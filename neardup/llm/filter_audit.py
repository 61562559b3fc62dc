"""How text filters act on each other, audited over a stream of files.

Five filters may each fail a document.  In which order they run decides which
of them gets the blame, so the report has every order and step.  One filter
fails copies of another document's text, and which of them is the original can
change while files arrive: the one with the smallest id so far is.

The files are read as micro-batches.  The state holds, for each text, the
original known so far; texts share it in small buckets.  When a smaller id arrives, the counters take the old
original back and count it again as a copy.  A batch's changes are written to
a folder of its own, so that a repeated batch replaces them, and the counters
are their sum.  All of the report follows from these counters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from neardup.plans.context import read_table, table_path
from neardup.session import scratch_path

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")
# Bytes of files in a micro-batch, for each core of the cluster.
BATCH_BYTES = 64 << 20
# Bytes of files for each bucket of texts. A bucket is one item of state, so it holds few texts.
BUCKET_BYTES = 32 << 10

# A counter's name is one of these, the failed filters A to D as a hex digit, both labels, and the part.
_ORIGINAL, _COPY = "0", "1"
# Starts the keys of counters; those of texts are hex digits. The other one stands after the id in a text's row.
_IS_COUNTER, _ID_END = "+", "\0"
_KEY = 32


def failures(text: Column) -> Column:
    """A bit for each of the filters A to D that the text fails; a null text is an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    failed = [F.size(words) < MIN_WORDS,
              100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
              100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.length(text),
              text.rlike(SYMBOLS)]
    bits = [F.when(f, F.lit(1 << i)).otherwise(F.lit(0)) for i, f in enumerate(failed)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def _least_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key, row, n`` for the state: of each text the least row of a batch, and the batch's documents by counter.

    Documents that are no copies within their batch count as originals at first.
    """
    for batch in batches:
        rows = pa.table(batch).sort_by([(c, "ascending") for c in ("key", "id", "counter")])
        keys = rows["key"].combine_chunks()
        first = np.ones(len(rows), dtype=bool)
        first[1:] = pc.not_equal(keys.slice(1), keys.slice(0, max(0, len(rows) - 1))).to_numpy(zero_copy_only=False)
        place = pc.if_else(pa.array(first), pa.scalar(_ORIGINAL), pa.scalar(_COPY))
        counts = pa.table({"row": pc.binary_join_element_wise(place, rows["counter"], "")}).group_by("row").aggregate([([], "count_all")])
        texts = rows.filter(pa.array(first))
        for columns in ([texts["key"], pc.binary_join_element_wise(texts["id"], texts["counter"], _ID_END), pa.array(np.zeros(len(texts), dtype=np.int64))],
                        [pc.binary_join_element_wise(pa.scalar(_IS_COUNTER), counts["row"], ""), counts["row"], counts["count_all"]]):
            yield from pa.table(columns, names=["key", "row", "n"]).combine_chunks().to_batches()


def _changes(bucket: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Changes of the counters from new rows of one bucket of texts. Its state lists each text's key and original."""
    originals = {entry[:_KEY]: entry[_KEY:] for entry in state.get[0]} if state.exists else {}
    changes: Counter = Counter()
    changed = False
    for frame in frames:
        for key, row, n in zip(*(frame[c].tolist() for c in ("key", "row", "n"))):
            if key.startswith(_IS_COUNTER):
                changes[row] += n
                continue
            known = originals.get(key)
            if known is None or row < known:
                originals[key], changed = row, True
            if known is not None:
                copy = max(known, row).partition(_ID_END)[2]
                changes[_ORIGINAL + copy] -= 1
                changes[_COPY + copy] += 1
    if changed:
        state.update(([key + row for key, row in originals.items()],))
    if changes:
        yield pd.DataFrame({"counter": list(changes), "n": list(changes.values())})


def _sortable(id_: Column, kind: T.DataType) -> Column:
    """The id as a string of the same order; a missing one comes last."""
    if isinstance(kind, T.IntegralType):
        id_ = F.lpad(F.hex(id_.cast("long").bitwiseXOR(F.lit(-2**63))), 16, "0")
    return F.coalesce(F.concat(F.lit("0"), id_.cast("string")), F.lit("1"))


def count_failures(docs: DataFrame, labels: DataFrame, checkpoint: str, output: str, buckets: int = 1 << 20) -> DataFrame:
    """``part, mask, good, toxic, n``: documents of each part by the filters that they fail and by label.

    ``docs`` is a stream of ``doc_id, text, part``. All files present are processed; with the same ``checkpoint`` and
    ``output``, a later call only takes new ones and needs the same number of ``buckets``, which should come to some ten
    texts each. Of rows that repeat an id and a text, one is the original. Each distinct text takes about 100 bytes of
    state; for large corpora, set Spark's state store to RocksDB.
    """
    spark = docs.sparkSession
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select("doc_id", F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("key"),
                       _sortable(F.col("doc_id"), docs.schema["doc_id"].dataType).alias("id"),
                       F.coalesce("part", F.lit("")).alias("part"), failures(F.col("text")).alias("mask")).join(known, "doc_id", "left")
    label = [F.coalesce(c, F.lit(0)).cast("string") for c in ("good", "toxic")]
    rows = rows.select("key", "id", F.concat(F.lower(F.hex("mask")), *label, "part").alias("counter"))
    changes = rows.mapInArrow(_least_first, "key string, row string, n long").withColumn(
        "bucket", F.pmod(F.xxhash64("key"), F.lit(buckets))).groupBy("bucket").applyInPandasWithState(
        _changes, "counter string, n long", "originals array<string>", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("counter").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    # An empty part, so that there is a table to read even before the first file.
    spark.createDataFrame([], "counter string, n long").write.mode("overwrite").parquet(f"{output}/batch=-1")
    changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write).trigger(
        availableNow=True).start().awaitTermination()
    counts = spark.read.parquet(output).groupBy("counter").agg(F.sum("n").alias("n")).where("n != 0")
    digits = [F.conv(F.substring("counter", i, 1), 16, 10).cast("int") for i in (1, 2, 3, 4)]
    return counts.select(F.expr("substring(counter, 5)").alias("part"), (digits[0] * COPY + digits[1]).alias("mask"),
                         digits[2].alias("good"), digits[3].alias("toxic"), "n")


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter removes in every order, from the counters: one row for each part, order and step."""
    def passing(kind: str) -> Column:
        """For each set of filters (as bits), the documents that fail none of them."""
        n = F.col("n") if kind == "every" else F.when(F.col(kind) == 1, F.col("n"))
        return F.array(*[F.coalesce(F.sum(F.when(F.col("mask").bitwiseAND(s) == 0, n)), F.lit(0)) for s in range(2 ** len(FILTERS))])

    shares = [sum(F.coalesce(F.sum(F.when(F.col("mask") == m, F.col("n") * (120 // m.bit_count()))), F.lit(0))
                  for m in range(1, 2 ** len(FILTERS)) if m >> i & 1) for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(*[passing(k).alias(k) for k in ("every", "good", "toxic")], F.array(*shares).alias("shapley"))
    orders = F.array(*[F.lit("".join(p)) for p in permutations(FILTERS)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letters = F.split(F.expr("substring(filter_order, 1, step)"), "")
    bits = F.aggregate(letters, F.lit(0), lambda sum_, x: sum_ + F.when(x == "", 0).otherwise(F.pow(F.lit(2), F.ascii(x) - 65).cast("int")))
    steps = steps.withColumn("after", bits).withColumn("place", F.ascii(F.expr("substring(filter_order, step, 1)")) - 65)
    steps = steps.withColumn("own", F.pow(F.lit(2), F.col("place")).cast("int"))
    before, every = F.col("after") - F.col("own"), 2 ** len(FILTERS) - 1

    def at(kind: str, filters: Column | int) -> Column:
        return F.get(F.col(kind), filters if isinstance(filters, Column) else F.lit(filters))

    def removed(kind: str) -> Column:
        return at(kind, before) - at(kind, F.col("after"))

    return steps.select("part", "filter_order", "step", at("every", F.col("after")).alias("kept"), removed("every").alias("removed"),
                        (at("every", 0) - at("every", F.col("own")) - removed("every")).alias("redundant"),
                        (at("every", every - F.col("own")) - at("every", every)).alias("unique_fails"),
                        removed("good").alias("good_lost"), removed("toxic").alias("toxic_lost"),
                        F.get("shapley", F.col("place")).alias("shapley"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of the five filters in each source of the documents."""
    path = table_path(tables_dir, "documents")
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size").distinct()
    buckets = max(1, (files.agg(F.sum("file_size")).first()[0] or 0) // BUCKET_BYTES)
    size = BATCH_BYTES * spark.sparkContext.defaultParallelism
    stream = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", size).parquet(
        path + "{,}")  # as a pattern, which may name a single file too
    root = scratch_path(spark, "filter-audit")
    docs = stream.select("doc_id", "text", F.col("source").alias("part"))
    return interactions(count_failures(docs, read_table(spark, tables_dir, "labels"), f"{root}/checkpoint", f"{root}/counters", buckets))
