"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

A text's features are the shares of its words, word pairs and 4-byte character
n-grams that fall into each hash bucket.  Executors compute them, so a training
sample reaches the driver as bounded vectors and never as texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.plans.context import read_table

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
# Shares are small; scaled up, they train at an ordinary step size.
SCALE = 20.0
_GRAM = 4


def gram_buckets(texts: spans.Texts, n: int = _GRAM) -> np.ndarray:
    """Bucket of the n-gram (at most 4 bytes) at each byte; the last ones of a text run into the next text."""
    padded = np.zeros(len(texts.data) + 4, dtype=np.uint8)
    padded[: len(texts.data)] = texts.data
    grams = np.ndarray(shape=(len(texts.data),), dtype="<u4", buffer=padded, strides=(1,))
    return ((grams & np.uint32(2 ** (8 * n) - 1)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


def gram_bounds(texts: spans.Texts, n: int = _GRAM) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each text, and the byte after its last whole n-gram's start."""
    return texts.offsets[:-1], np.maximum(texts.offsets[1:] - n + 1, texts.offsets[:-1])


def word_buckets(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word and of every two neighbouring words."""
    pairs, first = spans.window_hashes(hashes, owner, 2)
    every = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return every.astype(np.int64), np.concatenate([owner, owner[first]])


@dataclass
class Words:
    """A batch's words: byte ranges, the text of each, and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: spans.Texts) -> Words:
        starts, ends, owner = spans.word_ranges(texts)
        return cls(starts, ends, owner, spans.range_hashes(texts.data, starts, ends))


def text_features(column: pa.Array) -> pa.Array:
    """The buckets that a text has n-grams (first half) or words (second half) in, and their shares."""
    buckets, shares, sizes = [], [], []
    for part in spans.slices(column):
        texts = spans.texts_of(part)
        words = Words.of(texts)
        grams = gram_buckets(texts).astype(np.int64)
        starts, ends = gram_bounds(texts)
        at, owner = word_buckets(words.hashes, words.owner)
        order = np.argsort(owner, kind="stable")
        at, edges = at[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
        for i in range(len(texts)):
            size = 0
            for found, base in ((grams[starts[i]: ends[i]], 0), (at[edges[i]: edges[i + 1]], BUCKETS)):
                kinds, counts = np.unique(found, return_counts=True)
                buckets.append(kinds + base)
                shares.append(counts / max(1, len(found)))
                size += len(kinds)
            sizes.append(size)
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    flat = [np.concatenate(x) if x else np.zeros(0) for x in (buckets, shares)]
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, pa.array(flat[0].astype(np.int32))),
         pa.ListArray.from_arrays(offsets, pa.array(flat[1].astype(np.float32)))], ["buckets", "shares"])


def sample_by_class(labelled: DataFrame, label_col: str, per_class: int | dict[int, int],
                    key_col: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of each label, chosen by a hash of the key; rows without a label go.

    ``weight`` tells how many labelled rows each one stands for. The labels must
    be few, since their counts come to the driver.
    """
    known = labelled.where(F.col(label_col).isNotNull())
    counts = known.groupBy(label_col).count().collect()
    weight = F.lit(1.0)
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key_col)), F.lit(1 << 20)) / float(1 << 20)
    chosen = F.lit(False)
    for label, n in counts:
        rows = per_class.get(label, 0) if isinstance(per_class, dict) else per_class
        own = F.col(label_col) == F.lit(label)
        chosen = chosen | (own & (place < F.lit(rows / n)))
        weight = F.when(own, F.lit(max(1.0, n / max(1, rows)))).otherwise(weight)
    return known.where(chosen).withColumn("weight", weight)


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int | dict[int, int],
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, label, weight, text`` of a sample of labelled documents, about ``per_class`` for each label.

    An id labelled twice takes its greatest label. The sample's ids are bounded
    by ``per_class``, so they are sent to the documents instead of moving texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(
        "id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    chosen = sample_by_class(known, "label", per_class, "id")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")


def quality_classifier(spark: SparkSession, tables_dir: str, rows: int) -> TextClassifier:
    """A classifier of good quality (``labels.quality`` = 1), fitted on about ``rows`` documents of each kind.

    Jobs that follow each other share it as long as the files of both tables stay the same.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    files = docs.select("_metadata.*").union(labels.select("_metadata.*")).select(
        F.xxhash64("file_path", "file_size", "file_modification_time").alias("file")).distinct()
    key = (spark.sparkContext.applicationId, tables_dir, rows, files.agg(F.sum(F.col("file").cast("decimal(20, 0)"))).first()[0])
    if key not in _latest:
        _latest.clear()
        _latest[key] = fit(labelled_texts(docs, labels, "quality", rows))
    return _latest[key]


_latest: dict[tuple, TextClassifier] = {}


@dataclass
class TextClassifier:
    """Weights of n-gram and word buckets; ``slope`` and ``offset`` turn a sum into a calibrated log-odds."""

    grams: np.ndarray
    words: np.ndarray
    bias: float
    slope: float
    offset: float

    def log_odds(self, texts: spans.Texts, words: Words) -> np.ndarray:
        n = len(texts)
        sums = np.append(0.0, np.cumsum(self.grams[gram_buckets(texts)], dtype=np.float64))
        starts, ends = gram_bounds(texts)
        from_grams = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)
        at, owner = word_buckets(words.hashes, words.owner)
        from_words = spans.counts_by(owner, n, self.words[at]) / np.maximum(1, spans.counts_by(owner, n))
        return self.slope * (SCALE * (from_grams + from_words) + self.bias) + self.offset


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def calibrate(sums: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset of a logistic curve from sums to 0/1 labels, by damped Newton steps.

    ``weights`` are the labelled rows that each one stands for, so that the curve follows the labels' true shares.
    The targets stay a little short of 0 and 1, so separable labels give a finite slope.
    """
    positive, negative = int(labels.sum()), int((1 - labels).sum())
    if not positive or not negative:
        return 1.0, 0.0
    spread = float(np.std(sums)) or 1.0
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    weights = np.ones(len(sums)) if weights is None else weights / weights.mean()
    x, beta = np.stack([sums / spread, np.ones(len(sums))], axis=1), np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ beta)
        hessian = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(hessian, x.T @ (weights * (p - target))), -1, 1)
    return float(beta[0]) / spread, float(beta[1])


def fit(sample: DataFrame, epochs: int = 12, seed: int = 3) -> TextClassifier:
    """Train on ``id, label, text`` rows with label 0 or 1, and their ``weight`` if there is one.

    The sample must be bounded (see ``labelled_texts``), since one task trains on it; only the weights reach the
    driver. A fifth of the rows is held back to calibrate on. Without rows of both labels the classifier answers with
    the rows' own rate, 0.5 if there are none.
    """
    features = arrow_udf(text_features, "struct<buckets:array<int>,shares:array<float>>")
    weight = F.col("weight") if "weight" in sample.columns else F.lit(1.0)
    rows = sample.select("id", "label", weight.alias("weight"), features("text").alias("f")).select("id", "label", "weight", "f.*")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [batch for batch in batches if len(batch)]
        if found:
            model = _trained(pa.Table.from_batches(found).sort_by("id"), epochs, seed)
            yield pa.record_batch([[model.grams.tobytes()], [model.words.tobytes()], [model.bias], [model.slope], [model.offset]],
                                  ["grams", "words", "bias", "slope", "offset"])

    found = rows.repartition(1).mapInArrow(train, "grams binary, words binary, bias double, slope double, offset double").first()
    if found is None:
        return _constant(0.5)
    return TextClassifier(*(np.frombuffer(bytes(x), dtype=np.float32) for x in found[:2]), *found[2:])


def _constant(rate: float) -> TextClassifier:
    return TextClassifier(*np.zeros((2, BUCKETS), dtype=np.float32), float(np.log(rate / (1 - rate))), 1.0, 0.0)


def _trained(rows: pa.Table, epochs: int, seed: int) -> TextClassifier:
    labels, counts = rows["label"].to_numpy().astype(np.int64), rows["weight"].to_numpy()
    weights = np.zeros(2 * BUCKETS)
    if len(np.unique(labels)) < 2:
        return _constant((labels.sum() + 1) / (len(labels) + 2))
    lists = rows["buckets"].combine_chunks()
    offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)))
    buckets = lists.flatten().to_numpy()
    shares = rows["shares"].combine_chunks().flatten().to_numpy() * SCALE
    order = np.random.default_rng(seed).permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5:]
    importance = np.where(labels == 1, 0.5 / max(1e-9, labels.mean()), 0.5 / max(1e-9, 1 - labels.mean()))
    bias, squares, bias_square = 0.0, np.full(2 * BUCKETS, 1e-6), 1e-6

    def gathered(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[some + 1] - offsets[some]
        ends = np.cumsum(sizes)
        return np.repeat(offsets[some] - ends + sizes, sizes) + np.arange(ends[-1]), np.repeat(np.arange(len(some)), sizes)

    def sums(some: np.ndarray) -> np.ndarray:
        at, row = gathered(some)
        return np.bincount(row, weights=shares[at] * weights[buckets[at]], minlength=len(some)) + bias

    for _ in range(epochs):
        for start in range(0, len(train), 32):
            some = train[start: start + 32]
            at, row = gathered(some)
            error = (_sigmoid(np.bincount(row, weights=shares[at] * weights[buckets[at]], minlength=len(some)) + bias)
                     - labels[some]) * importance[some] / len(some)
            kinds, which = np.unique(buckets[at], return_inverse=True)
            slope = np.bincount(which, weights=shares[at] * error[row]) + 1e-6 * weights[kinds]
            squares[kinds] += slope**2
            weights[kinds] -= 0.3 * slope / np.sqrt(squares[kinds])
            bias_square += error.sum() ** 2
            bias -= 0.3 * error.sum() / np.sqrt(bias_square)
    slope, offset = calibrate(sums(held), labels[held], counts[held])
    weights = weights.astype(np.float32)
    return TextClassifier(weights[:BUCKETS], weights[BUCKETS:], bias, slope, offset)


def probability(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
