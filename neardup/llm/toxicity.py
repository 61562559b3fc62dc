"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Each word is in one of two states, clean or toxic.  Hashes of the word and of
its first bytes speak for a state, and so does the state of the word before.
Forward-backward gives every word's marginal probability.  The words of a whole
batch form one chain that starts afresh at each document; because steps of the
chain are 2x2 matrices, blocks of it run side by side.

Labels exist for documents only.  A word counts as a labelled toxic token if it
stands in many different places of toxic documents and hardly ever in others.
Copies of one document repeat the place, so they don't make a word toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.llm.text_classifier import calibrate, labelled_texts
from neardup.plans.context import read_table

TOXIC_SCORE = 0.7
SPAN_PROBABILITY = 0.5
# Labelled documents that the field is trained on: clean ones and toxic ones.
TRAINING_ROWS = {0: 3000, 1: 1200}
_BITS = 16
_PREFIX_BYTES = 5
_BLOCK = 128


def _run(matrices: np.ndarray) -> np.ndarray:
    """Row vectors ``v[t] = v[t-1] @ matrices[t]`` from ``v[-1] = (1, 0)``, each scaled to sum 1; shape (2, n)."""
    n = matrices.shape[-1]
    blocks = -(-n // _BLOCK)
    grid = np.zeros((2, 2, blocks * _BLOCK))
    grid[:, :, :n] = matrices
    grid[0, 0, n:] = grid[1, 1, n:] = 1
    grid = np.ascontiguousarray(grid.reshape(2, 2, blocks, _BLOCK).transpose(3, 0, 1, 2))

    def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
        return out / out.sum(axis=(0, 1))

    whole = grid[0]
    for step in grid[1:]:
        whole = times(whole, step)
    width = 1
    while width < blocks:
        whole = np.concatenate([whole[:, :, :width], times(whole[:, :, :-width], whole[:, :, width:])], axis=2)
        width *= 2
    vector = np.zeros((2, blocks))
    vector[0, 0] = 1
    vector[:, 1:] = whole[0, :, :-1] / whole[0, :, :-1].sum(axis=0)
    out = np.empty((_BLOCK, 2, blocks))
    for i, step in enumerate(grid):
        vector = vector[0] * step[0] + vector[1] * step[1]
        vector = vector / vector.sum(axis=0)
        out[i] = vector
    return out.transpose(1, 2, 0).reshape(2, -1)[:, :n]


def chain_marginals(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of the toxic state, and the expected number of steps between states.

    ``emission`` is the log-odds that a word itself gives, ``first`` marks the
    first word of each document, and ``transition`` holds the 2x2 log weights.
    """
    if not len(emission):
        return np.zeros(0), np.zeros((2, 2))
    speaks = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))])
    step = np.exp(transition)
    forward = _run(np.where(first, speaks[None], step[:, :, None] * speaks[None]) * np.ones((2, 1, 1)))
    # Backwards, the step into word t comes from word t + 1; after a document's last word all starts afresh.
    last = np.append(first[1:], True)
    after = np.roll(speaks, -1, axis=1)
    backward = _run(np.where(last, 1.0, after[:, None] * step.T[:, :, None])[:, :, ::-1])[:, ::-1]
    both = forward * backward
    inner = np.flatnonzero(~first)
    pairs = forward[:, None, inner - 1] * step[:, :, None] * (speaks * backward)[None, :, inner]
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class Words:
    """The words of a batch: ranges, document, and the hashed features of each."""

    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    hashes: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def of(cls, texts: spans.Texts) -> Words:
        starts, ends, owner = spans.word_ranges(texts, spans.LETTERS)
        data = spans.lower_ascii(texts.data)
        short = np.minimum(ends, starts + _PREFIX_BYTES)
        return cls(starts, ends, owner, spans.range_hashes(data, starts, ends), spans.range_hashes(data, starts, short))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - _BITS)).astype(np.int64)


@dataclass
class ToxicField:
    """Weights of words and of word beginnings, 2x2 transitions, and the calibration of document scores."""

    words: np.ndarray
    prefixes: np.ndarray
    bias: float
    transition: np.ndarray
    slope: float
    offset: float

    def marginals(self, hashes: np.ndarray, prefixes: np.ndarray, first: np.ndarray) -> np.ndarray:
        emission = self.words[_bucket(hashes)] + self.prefixes[_bucket(prefixes)] + self.bias
        return chain_marginals(emission, first, self.transition)[0]


def _highest(marginals: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Log-odds of each document's most toxic word."""
    best = np.full(n, 1e-6)
    np.maximum.at(best, owner, np.clip(marginals, 1e-6, 1 - 1e-6))
    return np.log(best / (1 - best))


def toxic_tokens(hashes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words are labelled toxic tokens, given whether each one's document is toxic.

    A word must stand between so many different neighbours in toxic documents
    that chance would hardly put any word there without clean ones, and at most
    one time in 50 in a clean document.
    """
    before = np.where(first, np.uint64(0), np.roll(hashes, 1))
    after = np.where(np.append(first[1:], True), np.uint64(0), np.roll(hashes, -1))
    place = spans.mix(before + spans.mix(after + np.uint64(1)))
    _, one = np.unique(spans.mix(hashes + spans.mix(place)), return_index=True)
    kinds, which = np.unique(hashes[one], return_inverse=True)
    bad, good = (np.bincount(which, weights=w, minlength=len(kinds)) for w in (toxic[one], ~toxic[one]))
    share = min(0.9, max(1e-3, toxic[one].mean())) if len(one) else 0.5
    enough = max(3.0, (np.log(max(1, len(kinds))) + 2) / -np.log(share))
    return toxic & np.isin(hashes, kinds[(bad >= enough) & (good * 50 <= bad)])


def _features(column: pa.Array) -> pa.Array:
    hashes, prefixes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [[0]]
    for part in spans.slices(column):
        texts = spans.texts_of(part)
        words = Words.of(texts)
        hashes.append(words.hashes)
        prefixes.append(words.prefixes)
        sizes.append(spans.counts_by(words.owner, len(texts)))
    offsets = pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).view(np.int64)))
                                       for x in (hashes, prefixes)], ["words", "prefixes"])


def train(docs: DataFrame, labels: DataFrame, rows: dict[int, int] | None = None, steps: int = 30) -> ToxicField:
    """Fit the field on a bounded sample of ``labels.toxic``; without toxic examples it finds nothing toxic."""
    features = arrow_udf(_features, "struct<words:array<long>,prefixes:array<long>>")
    table = labelled_texts(docs, labels, "toxic", rows or TRAINING_ROWS).select(
        "id", "label", "weight", features("text").alias("f")).select("id", "label", "weight", "f.*").toArrow().sort_by("id")
    label = table["label"].to_numpy().astype(np.int64)
    lists = table["words"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = lists.flatten().to_numpy().view(np.uint64)
    prefixes = table["prefixes"].combine_chunks().flatten().to_numpy().view(np.uint64)
    owner = np.repeat(np.arange(len(label)), sizes)
    first = np.diff(owner, prepend=-1) != 0
    answer = toxic_tokens(hashes, first, label[owner] == 1)
    size = 1 << _BITS
    weights, transition = np.zeros(2 * size + 1), np.zeros((2, 2))
    if answer.any():
        # As many clean documents as toxic ones are enough for the weights.
        quota = np.cumsum(label == 0) <= label.sum()
        some = (label[owner] == 1) | quota[owner]
        at = np.stack([_bucket(hashes[some]), size + _bucket(prefixes[some]), np.full(some.sum(), 2 * size)])
        begins, truth = first[some], answer[some].astype(float)
        state = truth.astype(np.int64)
        inner = np.flatnonzero(~begins)
        steps_seen = np.bincount(2 * state[inner - 1] + state[inner], minlength=4).reshape(2, 2)
        squares, transition_squares = np.full(len(weights), 1e-3), np.full((2, 2), 1e-3)
        for _ in range(steps):
            marginal, steps_expected = chain_marginals(weights[at].sum(axis=0), begins, transition)
            slope = np.bincount(at.ravel(), weights=np.tile(marginal - truth, 3), minlength=len(weights)) + 1e-3 * weights
            squares += slope**2
            weights -= slope / np.sqrt(squares)
            slope = steps_expected - steps_seen + 1e-3 * transition
            transition_squares += slope**2
            transition -= 0.3 * slope / np.sqrt(transition_squares)
    else:
        weights[-1] = -10.0
    field = ToxicField(weights[:size].astype(np.float32), weights[size: 2 * size].astype(np.float32),
                       float(weights[-1]), transition, 1.0, 0.0)
    highest = _highest(field.marginals(hashes, prefixes, first), owner, len(label))
    if answer.any():
        field.slope, field.offset = calibrate(highest, label, table["weight"].to_numpy())
    return field


def with_toxicity(docs: DataFrame, field: ToxicField, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add a struct column: ``score`` (0 to 1), ``predicted`` (1 from 0.7 on) and ``toxic_spans``.

    A span is ``start`` and ``end`` in code points; neighbouring toxic words
    share one. A null, empty or wordless text has no span and the lowest score.
    """

    def tag(column: pa.Array) -> pa.Array:
        scores, begins, ends, counts = [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [[0]]
        for part in spans.slices(column):
            texts = spans.texts_of(part)
            words = Words.of(texts)
            first = np.diff(words.owner, prepend=-1) != 0
            marginal = field.marginals(words.hashes, words.prefixes, first)
            sums = field.slope * _highest(marginal, words.owner, len(texts)) + field.offset
            scores.append(1 / (1 + np.exp(-np.clip(sums, -35, 35))))
            bad = marginal >= SPAN_PROBABILITY
            opens = np.flatnonzero(bad & (first | ~np.append(False, bad[:-1])))
            closes = np.flatnonzero(bad & np.append(first[1:] | ~bad[1:], True)) if len(bad) else opens
            points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80))
            base = points[texts.offsets[words.owner[opens]]]
            begins.append(points[words.starts[opens]] - base)
            ends.append(points[words.ends[closes]] - base)
            counts.append(spans.counts_by(words.owner[opens], len(texts)))
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int32)) for x in (begins, ends)],
                                           ["start", "end"])
        offsets = pa.array(np.cumsum(np.concatenate(counts)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(offsets, found)],
                                          ["score", "toxic_spans"])

    tagger = arrow_udf(tag, "struct<score:double,toxic_spans:array<struct<start:int,end:int>>>").asNondeterministic()
    tagged = docs.withColumn(out, tagger(F.col(text_col)))
    return tagged.withColumn(out, F.struct(F.col(out).score.alias("score"),
                                           (F.col(out).score >= TOXIC_SCORE).cast("int").alias("predicted"),
                                           F.col(out).toxic_spans.alias("toxic_spans")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. Rows whose id has CRC-32 remainder 1 modulo 3 are held out of training."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scored = with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), train(docs, labels.where(~held_out)))
    return scored.select("doc_id", "held_out", "toxicity.*")
