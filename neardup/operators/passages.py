"""Longest passages that a document shares word for word with another one.

All passages could be found from the windows of ``min_tokens`` tokens that
several documents hold, but a row for every window of a corpus is too much to
shuffle.  So the windows are narrowed down first:

1. A window's sign is the least hash of the shorter runs inside it.  Neighbouring
   windows mostly have the same sign, so a text has few signs, and only windows
   whose sign another text has too can be shared.
2. Of the shared windows, a longest passage starts only where the token before
   it differs between the window's places, and ends only where the token after
   it does.
3. Every stretch from such a start to such an end, within shared windows, is a
   run that may be copied as a whole.  Runs are counted by hash, and the longest
   copied ones are the passages.

Documents with equal tokens are one text with a number of copies, so that
copies cost no more than one document.  The third step makes one row for each
start and end of a shared stretch; there are few of them unless many slightly
different copies of a long text exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neardup.functions import minhash, runs
from neardup.operators.jaccard import text_groups_in_place
from neardup.session import saved

MIN_TOKENS = 50
# Runs made at once in a task.
_RUNS = 1 << 18


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row and token hashes of each text; a text at a time, so that long ones don't add up."""
    for row in range(len(batch)):
        yield row, minhash.token_hashes(batch["norm"].slice(row, 1))[0]


def _signs(tokens: np.ndarray, window: int) -> np.ndarray:
    """The sign of each window: the least hash of its runs of half the length."""
    part = (window + 1) // 2
    return runs.sliding_minimum(runs.window_hashes(tokens, part), window - part + 1)


def _repeat(batch: pa.RecordBatch, row: int, times: int, columns: list[str]) -> list[pa.Array]:
    return [pa.repeat(batch[c][row], times) for c in columns]


def _sign_rows(window: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tokens in _texts(batch):
                signs = np.unique(_signs(tokens, window))
                yield pa.record_batch([*_repeat(batch, row, len(signs), ["gid"]), pa.array(signs.view(np.int64))], ["gid", "sign"])

    return rows


def _window_rows(window: int) -> Callable:
    """``gid, place, window, before, after`` of windows that may be shared; no token stands before a text's first one."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tokens in _texts(batch):
                signs = _signs(tokens, window)
                shared = np.array(batch["signs"][row].as_py() or [], dtype=np.int64).view(np.uint64)
                whole = batch["n_docs"][row].as_py() > 1
                place = np.arange(len(signs)) if whole else np.flatnonzero(np.isin(signs, shared))
                hashes, ends = tokens.view(np.int64), place + window
                yield pa.record_batch([
                    *_repeat(batch, row, len(place), ["gid", "n_docs"]), pa.array(place), pa.array(runs.window_hashes(tokens, window)[place].view(np.int64)),
                    pa.array(hashes[place - 1], mask=place == 0), pa.array(hashes[ends % len(tokens)], mask=ends == len(tokens))],
                    ["gid", "n_docs", "place", "window", "before", "after"])

    return rows


def _run_rows(window: int) -> Callable:
    """``gid, n_docs, start, size, run``: every stretch of shared windows from a possible start to a possible end.

    ``marks`` lists the shared windows of a text as place * 4, with 2 more for a start and 1 more for an end.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, tokens in _texts(batch):
                marks = np.sort(np.array(batch["marks"][row].as_py(), dtype=np.int64))
                place = marks >> 2
                stretch = np.cumsum(np.diff(place, prepend=place[0]) > 1)
                first, last = np.flatnonzero(marks & 2), np.flatnonzero(marks & 1)
                # The ends of each start are consecutive: from the start itself to the last one of its stretch.
                low = np.searchsorted(last, first)
                n_ends = np.searchsorted(stretch[last], stretch[first], side="right") - low
                done = np.append(0, np.cumsum(n_ends))
                for begin in range(0, int(done[-1]), _RUNS):
                    number = np.arange(begin, min(begin + _RUNS, int(done[-1])))
                    own = np.searchsorted(done, number, side="right") - 1
                    start = place[first[own]]
                    size = place[last[low[own] + number - done[own]]] + window - start
                    yield pa.record_batch([*_repeat(batch, row, len(number), ["gid", "n_docs"]), pa.array(start), pa.array(size),
                                           pa.array(runs.run_hashes(tokens, start, size).view(np.int64))],
                                          ["gid", "n_docs", "start", "size", "run"])

    return rows


def _copied_runs(texts: DataFrame, window: int) -> DataFrame:
    """``gid, n_docs, start, size, run`` of distinct texts (``gid, norm, n_docs``): all runs that may be passages."""
    signs = saved(texts.select("gid", "norm").mapInArrow(_sign_rows(window), "gid string, sign long"), "signs")
    shared = signs.groupBy("sign").agg(F.count("*").alias("n")).where("n > 1").select("sign")
    known = signs.join(shared, "sign").groupBy("gid").agg(F.collect_list("sign").alias("signs"))
    near = texts.join(known, "gid", "left").where("signs is not null or n_docs > 1")
    # Equal windows meet in one task, where they are compared and marked without being moved again.
    windows = near.mapInArrow(_window_rows(window), "gid string, n_docs long, place long, window long, before long, after long").repartition(
        "window").persist()

    def differs(side: str):
        return F.when((F.count(side) < F.count("*")) | (F.min(side) != F.max(side)), 1).otherwise(0)

    held = windows.groupBy("window").agg((differs("before") * 2 + differs("after")).alias("mark"), F.max("n_docs").alias("copies"),
                                         (F.min("gid") != F.max("gid")).alias("shared")).where("shared or copies > 1")
    marks = windows.join(held.select("window", "mark"), "window").groupBy("gid").agg(
        F.collect_list(F.col("place") * 4 + F.col("mark")).alias("marks"))
    return saved(texts.join(marks, "gid").mapInArrow(_run_rows(window), "gid string, n_docs long, start long, size long, run long"), "runs")


def shared_passages(docs: DataFrame, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """``(doc_id, start_token, end_token, other_id, other_start, n_docs)``: longest runs of tokens that another document holds.

    ``docs`` has ``doc_id, text``. Passages have ``min_tokens`` (2 or more) and may overlap, but none lies inside
    another. ``other_id`` is the least other document that holds the passage, ``other_start`` its first place there, and
    ``n_docs`` counts all documents that hold it.
    """
    if min_tokens < 2:
        raise ValueError(f"a passage has two tokens or more, got {min_tokens!r}")
    groups, members = text_groups_in_place(docs)
    enough = F.length("norm") - F.length(F.replace("norm", F.lit(" "), F.lit(""))) + 1 >= min_tokens
    found = _copied_runs(groups.where(enough), min_tokens)
    holders = saved(found.groupBy("run", "gid").agg(F.min("start").alias("start"), F.max("n_docs").alias("n_docs")), "holders")
    place = F.struct("gid", "start")
    copied = saved(holders.groupBy("run").agg(F.sum("n_docs").alias("n_docs"), F.min(place).alias("least")).where("n_docs > 1"), "copied-runs")

    longest = found.drop("n_docs").join(copied, "run").groupBy("gid", "start").agg(F.max(F.struct("size", "run", "n_docs", "least")).alias("r"))
    end = F.col("start") + F.col("r.size") - 1
    before = F.max(end).over(Window.partitionBy("gid").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    passages = saved(longest.withColumn("before", before).where(end > F.coalesce("before", F.lit(-1))).select(
        "gid", "start", end.alias("end"), "r.run", "r.n_docs", "r.least"), "passages")

    # The least holder itself needs the next one: another text, or a copy of its own.
    own = passages.where("gid = least.gid").select("run", F.col("gid").alias("own")).distinct()
    others = holders.join(own, "run").where("gid != own").groupBy("run").agg(F.min(place).alias("other"))
    twins = members.where("doc_id != gid").groupBy("gid").agg(F.min("doc_id").alias("twin"))
    twin = F.when(F.col("twin").isNotNull(), F.struct(F.col("twin").alias("gid"), F.col("least.start").alias("start")))
    nearest = passages.join(others, "run", "left").join(twins, "gid", "left").withColumn("next", F.least("other", twin))
    best = F.when(F.col("doc_id") == F.col("least.gid"), F.col("next")).otherwise(F.col("least"))
    return nearest.join(members, "gid").withColumn("best", best).select(
        "doc_id", F.col("start").alias("start_token"), F.col("end").alias("end_token"), F.col("best.gid").alias("other_id"),
        F.col("best.start").alias("other_start"), "n_docs")
