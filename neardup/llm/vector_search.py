"""Approximate nearest neighbours by cosine, with collision-counting hashing.

Every vector is projected onto random lines, and each line keeps its vectors
sorted.  Around a query's own projection a window opens on every line; a vector
collides once for each window that it lies in.  The windows widen (a virtual
rehashing, since nothing is hashed anew) until enough vectors have collided on
half of the lines.  Those are compared with the query exactly.

Vectors are dealt into blocks of bounded size, and so are the queries; each
pair of blocks is one group of work, and a query's best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup.plans.context import read_table

BLOCK_ROWS = 4096
LINES = 192
# A vector is verified once it has collided on this share of the lines.
COLLISION_SHARE = 0.5
# The windows widen until this share of a block is verified.
VERIFIED_SHARE = 0.25
FIRST_RADIUS = 0.5
WIDENING = 1.25


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query; equal rows get equal values."""
    scaled, one = vectors / np.abs(vectors).max(axis=1, keepdims=True), query / np.abs(query).max()
    return (scaled * one).sum(axis=1) / np.sqrt((scaled * scaled).sum(axis=1) * (one * one).sum())


class Lines:
    """Sorted projections of a block of vectors."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES):
        self.directions = np.random.default_rng(17).normal(size=(vectors.shape[1], lines))
        projected = _unit(vectors) @ self.directions
        self.order = np.argsort(projected, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, at least ``wanted`` rows (or all) that collide with it on enough lines."""
        lines, n = self.order.shape
        centres = (_unit(queries) @ self.directions).T
        counts, radius = np.zeros((len(queries), n), dtype=np.int16), FIRST_RADIUS
        low = np.array([np.searchsorted(row, c) for row, c in zip(self.sorted, centres)])
        high, left = low.copy(), np.arange(len(queries))
        while len(left):
            wider_low = np.array([np.searchsorted(row, c - radius) for row, c in zip(self.sorted, centres[:, left])])
            wider_high = np.array([np.searchsorted(row, c + radius, side="right") for row, c in zip(self.sorted, centres[:, left])])
            done = np.zeros(len(left), dtype=bool)
            for at, q in enumerate(left):
                new = [row[a:b] for row, a, b in zip(self.order, wider_low[:, at], low[:, q])]
                new += [row[a:b] for row, a, b in zip(self.order, high[:, q], wider_high[:, at])]
                counts[q] += np.bincount(np.concatenate(new), minlength=n).astype(np.int16)
                found = np.flatnonzero(counts[q] >= COLLISION_SHARE * lines)
                if len(found) >= min(wanted, n):
                    done[at] = True
                    yield q, found
            low[:, left], high[:, left] = wider_low, wider_high
            left, radius = left[~done], radius * WIDENING


def _search(k: int):
    def search(group: pa.Table) -> pa.Table:
        ids, asks = group["id"].to_numpy(), group["is_query"].to_numpy()
        vectors = np.array(group["vector"].to_pylist(), dtype=np.float64).reshape(len(ids), -1)
        rows, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
        out: list[tuple[np.ndarray, ...]] = []
        if len(rows) and len(queries):
            data, names = vectors[rows], ids[rows]
            lines = Lines(data)
            wanted = max(k + 1, int(VERIFIED_SHARE * len(rows)))
            for at, near in lines.candidates(vectors[queries], wanted):
                q = queries[at]
                near = near[names[near] != ids[q]]
                score = cosines(data[near], vectors[q])
                best = np.lexsort((names[near], -score))[:k]
                out.append((np.full(len(best), ids[q]), names[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        names=["query_id", "vec_id", "score"])

    return search


def usable(vector: Column) -> Column:
    """Is the vector non-null, without null or non-finite components, and not zero?"""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each row that is a query.

    A row is never its own neighbour. Ties go to the smaller id. Rows whose
    vector is null, zero or not finite take no part; a repeated row counts once.
    Vectors of different lengths are an error. The blocks grow in number
    with the table, never in size.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id"])
    least, most, n, asks = rows.agg(F.min(F.size("vector")), F.max(F.size("vector")), F.count("*"), F.count_if("is_query")).first()
    if least != most:
        raise ValueError(f"vectors of {least} to {most} components can't be compared")
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-asks // BLOCK_ROWS))
    place = F.xxhash64("id")
    data = rows.select("id", "vector", F.lit(False).alias("is_query"), F.pmod(place, F.lit(blocks)).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = rows.where("is_query").select(
        "id", "vector", "is_query", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
        F.pmod(place, F.lit(query_blocks)).cast("int").alias("query_block"))
    found = data.unionByName(queries).groupBy("block", "query_block").applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
