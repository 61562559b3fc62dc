"""Best-fit packing of tokenized documents into sequences of fixed length.

Longer documents are cut first, so every piece has one of at most ``LENGTH``
sizes.  Pieces of one size are interchangeable; their rank among equals, found
on Spark, tells them apart.  Matching therefore runs on size classes, from the
largest pieces down: a sweep matches a class with its successor, the smallest
class of gaps that holds it, the k-th piece with the k-th gap.  The gaps shrink
and the next sweep follows.  The sweeps need one number for each size, whatever
the corpus, and give every piece its place in one parallel pass.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import bpe
from neardup.plans.context import read_table
from neardup.session import scratch_path

LENGTH = 2048
# Token id that ends every document.
END_ID = 0


def sweeps(counts: np.ndarray, length: int) -> np.ndarray:
    """Placements of all pieces; ``counts[s]`` is the number of pieces of size ``s``.

    Each row says: from piece ``rank`` of ``size`` on, ``each`` pieces go into
    every sequence from ``sequence`` on, starting at ``offset``.
    """
    placements = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap size -> (first sequence, number of sequences)
    sizes: list[int] = []
    opened = 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, number))

    for size in range(length, 0, -1):
        left, rank = int(counts[size]), 0
        while left:
            at = bisect.bisect_left(sizes, size)
            gap = sizes[at] if at < len(sizes) else length
            each = gap // size
            needed = -(-left // each)
            if at == len(sizes):
                first, number = opened, needed
                opened += needed
            else:
                first, number = gaps[gap].pop()
                if number > needed:
                    gaps[gap].append((first + needed, number - needed))
                    number = needed
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            placements.append((size, rank, first, length - gap, each))
            placed = min(left, number * each)
            full, over = divmod(placed, each)
            add(gap - each * size, first, full)
            add(gap - over * size, first + full, 1 if over else 0)
            left, rank = left - placed, rank + placed
    return np.array(placements, dtype=np.int64).reshape(-1, 5)


def _cutter(tables, length: int, keep_ids: bool):
    """For each text: its pieces with start, length, checksum and, if wanted, ids."""
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]
    kinds = "piece:int,start:long,length:int,ids_crc32:long" + (",ids:array<int>" if keep_ids else "")

    @arrow_udf(f"array<struct<{kinds}>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = bpe.Codec(tables.value)
        for texts in batches:
            lists = codec.encode(texts)
            bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
            columns, numbers, ids = [[], [], [], []], [0], []
            for a, b in zip(bounds[:-1], bounds[1:]):
                document = np.append(flat[a:b], np.int32(END_ID)).astype("<u4")
                pieces = -(-len(document) // length)
                start = 0
                for piece in range(pieces):
                    end = len(document) - (pieces - 1 - piece) * length
                    for column, value in zip(columns, (piece, start, end - start, zlib.crc32(document[start:end]))):
                        column.append(value)
                    if keep_ids:
                        ids.append(document[start:end].astype(np.int32))
                    start = end
                numbers.append(pieces)
            arrays = [pa.array(c, type=k) for c, (_, k) in zip(columns, fields)]
            if keep_ids:
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))))
            names = [name for name, _ in fields] + ["ids"] * keep_ids
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(numbers).astype(np.int32)),
                                           pa.StructArray.from_arrays(arrays, names))

    return cut


def pack(docs: DataFrame, ranks_path: str, length: int = LENGTH, keep_ids: bool = False, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    A document is its token ids and then ``END_ID``; a null text has the end
    only. A document over ``length`` is cut into pieces of that length, the
    first of which may be shorter. ``keep_ids`` adds the pieces' ids. Repeated
    rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    cut = _cutter(bpe.shared_tables(spark, ranks_path), length, keep_ids)
    path = scratch_path(spark, "pieces")
    docs.select(F.col(id_col).alias("doc_id"), F.explode(cut(F.col(text_col))).alias("p")).select(
        "doc_id", "p.*", F.monotonically_increasing_id().alias("row")).write.parquet(path)
    # The row number holds the task that wrote the row, so ranks need no sort of all pieces of a size.
    pieces = spark.read.parquet(path).withColumn("task", F.shiftright("row", 33))
    parts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    counts = np.zeros(length + 1, dtype=np.int64)
    for size, n in parts.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each size
        counts[size] = n
    placements = sweeps(counts, length)
    keys = placements[:, 0] << 40 | placements[:, 1]
    order = np.argsort(keys)
    keys, placements = keys[order], placements[order]

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (sizes, ranks))
        _, first, sequence, offset, each = placements[np.searchsorted(keys, size << 40 | rank, side="right") - 1].T
        nth, place_in = np.divmod(rank - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + nth), pa.array(offset + place_in * size)],
                                          ["sequence_id", "offset"])

    in_task = F.row_number().over(Window.partitionBy("task", "length").orderBy("row")) - 1
    ranked = pieces.withColumn("in_task", in_task).join(ahead, ["length", "task"])
    placed = ranked.withColumn("at", place.asNondeterministic()("length", F.col("in_task") + F.col("ahead")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "at.*",
                         *(["ids"] if keep_ids else []))


def _ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document goes.

    The vocabulary is ``byte_bpe_50k`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack(read_table(spark, tables_dir, "documents"), _ranks_path())


def pack_with_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The packed pieces with their token ids, ready to be written as training sequences."""
    return pack(docs, _ranks_path(), keep_ids=True)
