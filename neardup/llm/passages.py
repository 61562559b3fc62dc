"""Removal of passages that also stand elsewhere, word for word.

A window of 35 words is repeated if its words also start at another place, in
the same document or another one; every word of a repeated window goes.  The
windows are too many to shuffle, so a sparse de Bruijn graph settles most of
them:

* Edges are chosen word k-mers.  A k-mer is chosen if its first or last word
  triple has the lowest hash of all its triples (a closed syncmer).  The choice
  depends on the k-mer alone, and every window holds at least one.
* An edge that occurs once rules out all windows that hold it.
* An edge that stands between the same neighbours wherever it occurs doesn't
  branch.  Runs of such edges in a document are one compacted path, and all
  windows on it are repeated.
* Only windows that hold a branching edge are left.  They are found again by
  their documents' coordinates, and their whole contents are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.plans.context import read_table
from neardup.session import scratch_path

WINDOW = 35
_TRIPLE = 3


def _write(df: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared folder and read back, so that a lost executor doesn't repeat the work before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def edge_words(window: int) -> int:
    """The most words that a k-mer can have for every window to hold a chosen one."""
    return (window + 1 + _TRIPLE) // 2


class Words:
    """The words of a batch of texts, and the chosen k-mers of those that hold a window."""

    def __init__(self, texts: spans.Texts, window: int):
        self.texts, self.window, self.k = texts, window, edge_words(window)
        self.starts, self.ends, self.owner = spans.word_ranges(texts)
        self.hashes = spans.range_hashes(texts.data, self.starts, self.ends)
        self.counts = spans.counts_by(self.owner, len(texts))
        self.firsts = np.cumsum(self.counts) - self.counts
        self.edges = self._chosen()

    def _chosen(self) -> np.ndarray:
        """Index of the first word of each chosen k-mer."""
        n, reach = len(self.hashes) - self.k + 1, self.k - _TRIPLE
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        triples = spans.mix(self.hashes[:-2] + spans.mix(self.hashes[1:-1] + spans.mix(self.hashes[2:])))
        lowest, width = triples, 1
        while width <= reach:
            step = min(width, reach + 1 - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        chosen = (triples[:n] == lowest) | (triples[reach: reach + n] == lowest)
        chosen &= (self.owner[:n] == self.owner[self.k - 1:]) & (self.counts[self.owner[:n]] >= self.window)
        return np.flatnonzero(chosen)

    def windows(self) -> np.ndarray:
        """Index of the first word of each window."""
        n = max(0, len(self.hashes) - self.window + 1)
        return np.flatnonzero(self.owner[:n] == self.owner[len(self.owner) - n:])

    def surroundings(self) -> np.ndarray:
        """A hash of the stretch from the edge before each edge to the one after it, or to the text's ends."""
        whose = self.owner[self.edges]
        same = np.zeros(len(whose) + 1, dtype=bool)
        same[1:-1] = whose[1:] == whose[:-1]
        first, last = self.firsts[whose], self.firsts[whose] + self.counts[whose]
        low = np.where(same[:-1], np.roll(self.edges, 1), first)
        high = np.where(same[1:], np.roll(self.edges, -1) + self.k, last)
        return spans.range_hashes(self.hashes, low, high)


def _lists(values: np.ndarray, owner: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=n)))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values, kind))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and the row of each; a null list has none."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(column)), sizes)


def _edges_of(window: int):
    """For each text the places, hashes and surroundings of its edges."""

    @arrow_udf("struct<place:array<int>,edge:array<long>,around:array<long>>")
    def edges(column: pa.Array) -> pa.Array:
        out = []
        for part in spans.slices(column):
            words = Words(spans.texts_of(part), window)
            whose = words.owner[words.edges]
            columns = (words.edges - words.firsts[whose], spans.range_hashes(words.hashes, words.edges, words.edges + words.k).view(np.int64),
                       words.surroundings().view(np.int64))
            out.append(pa.StructArray.from_arrays(
                [_lists(c, whose, len(part), k) for c, k in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["place", "edge", "around"]))
        return pa.concat_arrays(out) if out else pa.array([], edges_type)

    edges_type = pa.struct([("place", pa.list_(pa.int32())), ("edge", pa.list_(pa.int64())), ("around", pa.list_(pa.int64()))])
    return edges.asNondeterministic()  # so that one evaluation serves every field


def _sorted_out(window: int):
    """For each text and its repeated edges (place * 2, and 1 more if it doesn't branch): windows that are settled or open.

    ``settled`` has the first and last window of each path, ``open`` the windows to look up and ``hash`` their contents.
    """
    kinds = [("settled", pa.list_(pa.int32())), ("open", pa.list_(pa.int32())), ("hash", pa.list_(pa.int64()))]

    @arrow_udf("struct<settled:array<int>,open:array<int>,hash:array<long>>")
    def sort_out(column: pa.Array, marks: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in spans.slices(column):
            words = Words(spans.texts_of(part), window)
            marked, row = _flat(marks.slice(at, len(part)))
            at += len(part)
            single, branching = np.zeros((2, len(words.hashes) + 1), dtype=np.int64)
            single[words.edges + 1] = 1
            single[words.firsts[row] + (marked >> 1) + 1] = 0
            branching[words.firsts[row] + (marked >> 1) + 1] = 1 - (marked & 1)
            single, branching = np.cumsum(single), np.cumsum(branching)
            first = words.windows()
            last = first + window - words.k + 1
            repeated = single[last] == single[first]
            certain = branching[last] == branching[first]
            settled, whole = first[repeated & certain], first[repeated & ~certain]
            new = np.ones(len(settled) + 1, dtype=bool)
            new[1:-1] = (np.diff(settled) > 1) | (np.diff(words.owner[settled]) > 0)
            ends = np.stack([settled[new[:-1]], settled[new[1:]]], axis=1).reshape(-1)
            columns = ((ends, ends), (whole, whole), (spans.range_hashes(words.hashes, whole, whole + window).view(np.int64), whole))
            out.append(pa.StructArray.from_arrays([
                _lists(c if k[1].value_type == pa.int64() else c - words.firsts[words.owner[w]], words.owner[w], len(part), k[1].value_type)
                for (c, w), k in zip(columns, kinds)], [k[0] for k in kinds]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(kinds))

    return sort_out.asNondeterministic()


def _without(window: int):
    """For each text, the first and last windows of repeated runs, and single repeated windows: what is left of it."""

    @arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def remove(column: pa.Array, runs: pa.Array, singles: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in spans.slices(column):
            texts = spans.texts_of(part)
            starts, ends, owner = spans.word_ranges(texts)
            counts = spans.counts_by(owner, len(texts))
            firsts = np.cumsum(counts) - counts
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            places, row = _flat(runs.slice(at, len(part)))
            places += firsts[row]
            np.add.at(change, places[::2], 1)
            np.add.at(change, places[1::2] + window, -1)
            places, row = _flat(singles.slice(at, len(part)))
            places += firsts[row]
            np.add.at(change, places, 1)
            np.add.at(change, places + window, -1)
            at += len(part)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            # Each word but a text's first one takes the separator before it along.
            new = np.ones(len(kept), dtype=bool)
            new[1:] = owner[kept][1:] != owner[kept][:-1]
            data, begins = texts.data.copy(), starts[kept] - ~new
            data[begins[~new]] = 0x20
            inside = np.zeros(len(data) + 1, dtype=np.int8)
            inside[begins] += 1
            inside[ends[kept]] -= 1
            inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            sizes = np.append(0, np.cumsum(inside))
            text = pa.Array.from_buffers(pa.large_string(), len(part), [
                None, pa.py_buffer(sizes[texts.offsets].astype(np.int64)), pa.py_buffer(data[inside])])
            out.append(pa.StructArray.from_arrays([
                pa.array(counts, pa.int64()), pa.array(counts - spans.counts_by(owner[kept], len(texts)), pa.int64()),
                text.cast(pa.string())], ["n_words", "n_removed", "kept"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct(
            [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return remove.asNondeterministic()


def _repeated(rows: DataFrame, key: str, *more) -> DataFrame:
    """The keys that occur twice or more, with further aggregates.

    They are written, so that a join with them reads a plain table, whose partitions Spark can split at a frequent key.
    """
    return _write(rows.groupBy(key).agg(F.count("*").alias("n"), *more).where("n > 1").drop("n"), f"repeated-{key}")


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc, runs, singles`` for each document with repeated windows, from ``doc, text`` rows.

    ``runs`` alternates the first and the last window of a run of repeated ones,
    ``singles`` lists others; a window is known by its first word, from 0.
    """
    found = docs.select("doc", _edges_of(window)("text").alias("e")).select("doc", F.explode(F.arrays_zip("e.place", "e.edge", "e.around")).alias("e"))
    edges = _write(found.select("doc", "e.*"), "edges")
    known = _repeated(edges, "edge", (F.min("around") == F.max("around")).cast("int").alias("straight"))
    marks = edges.select("doc", "place", "edge").join(known, "edge").groupBy("doc").agg(
        F.collect_list(F.col("place") * 2 + F.col("straight")).alias("marks"))
    windows = _write(docs.join(marks, "doc").select("doc", _sorted_out(window)("text", "marks").alias("w")).select("doc", "w.*"), "windows")
    lookups = windows.select("doc", F.explode(F.arrays_zip("open", "hash")).alias("w")).select("doc", "w.*")
    singles = lookups.join(_repeated(lookups, "hash"), "hash").groupBy("doc").agg(F.collect_set("open").alias("singles"))
    # Rows that repeat a document have one line of windows.
    runs = windows.where("size(settled) > 0").groupBy("doc").agg(F.first("settled").alias("runs"))
    return runs.join(singles, "doc", "full")


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_removed, kept``: every text without its repeated passages, its words joined by one space.

    Words are runs of anything but white space (space and U+0009 to U+000D). A null text has no words and leaves an
    empty one. Texts of fewer than ``window`` words stay whole. Rows that repeat an id and a text count as repeats
    of each other.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    repeated = _write(repeated_windows(texts.select("doc", "text"), window), "repeated-windows")
    return texts.join(repeated, "doc", "left").select("id", _without(window)("text", "runs", "singles").alias("t")).select("id", "t.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in repeated passages, and a digest of what is left."""
    left = without_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
