"""Language identification by averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its 3-byte subwords, which are
hashed into buckets.  Embeddings and softmax are trained together by stochastic
gradient descent on a bounded sample.  For scoring they are multiplied out, so
each subword costs one lookup for every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans
from neardup.llm.text_classifier import BUCKETS, gram_bounds, gram_buckets, sample_by_class
from neardup.plans.context import read_table

SUBWORD = 3
DIMENSIONS = 16
# Labelled texts of each language that the model is trained on.
TRAINING_ROWS = 600
# Share of wrong answers among accepted held-back rows that calibration allows.
MAX_ERROR = 0.01
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """``table`` holds each subword's part of each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    min_score: float

    def logits(self, column: pa.Array) -> np.ndarray:
        parts = [np.zeros((0, len(self.languages)))]
        for part in spans.slices(column):
            texts = spans.texts_of(part)
            buckets, (starts, ends) = gram_buckets(texts, SUBWORD), gram_bounds(texts, SUBWORD)
            out = np.empty((len(texts), len(self.languages)))
            for i, weights in enumerate(self.table.T):
                sums = np.append(0.0, np.cumsum(np.ascontiguousarray(weights)[buckets], dtype=np.float64))
                out[:, i] = (sums[ends] - sums[starts]) / np.maximum(1, ends - starts) + self.bias[i]
            parts.append(out)
        return np.concatenate(parts)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def subword_shares(column: pa.Array) -> pa.Array:
    """Each text's subword buckets and the share of its subwords in each."""
    buckets, shares, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)], [0]
    for part in spans.slices(column):
        texts = spans.texts_of(part)
        every = gram_buckets(texts, SUBWORD)
        for start, end in zip(*gram_bounds(texts, SUBWORD)):
            kinds, counts = np.unique(every[start:end], return_counts=True)
            buckets.append(kinds.astype(np.int32))
            shares.append((counts / max(1, end - start)).astype(np.float32))
            sizes.append(len(kinds))
    offsets = pa.array(np.cumsum(sizes).astype(np.int32))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x)))
                                       for x in (buckets, shares)], ["buckets", "shares"])


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          rows: int = TRAINING_ROWS, epochs: int = 6, seed: int = 5) -> LanguageModel:
    """Fit on about ``rows`` texts of each language; rows without a language or text are left out.

    A fifth of the sample is held back. On it the softmax temperature is set,
    and the lowest score at which at most ``MAX_ERROR`` of the accepted answers
    are wrong. Without any labelled text the model knows no language.
    """
    known = labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"),
                            F.col(text_col).alias("text")).where("text is not null")
    features = arrow_udf(subword_shares, "struct<buckets:array<int>,shares:array<float>>")
    sample = sample_by_class(known, "lang", rows).select("doc_id", "lang", features("text").alias("f")).select(
        "doc_id", "lang", "f.buckets", "f.shares").toArrow().sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    answers = np.searchsorted(languages, sample["lang"].to_pylist())
    buckets = [np.asarray(b, dtype=np.int64) for b in sample["buckets"].to_pylist()]
    shares = [np.asarray(s, dtype=np.float64) for s in sample["shares"].to_pylist()]
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = random.permutation(len(answers))
    held, chosen = order[: len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in random.permutation(chosen):
            average = shares[i] @ embedding[buckets[i]]
            error = softmax((average @ weights + bias)[None])[0]
            error[answers[i]] -= 1
            back = weights @ error
            weights -= rate * 0.1 * np.outer(average, error)
            bias -= rate * 0.01 * error
            embedding[buckets[i]] -= rate * 10 * shares[i][:, None] * back
    table = (embedding @ weights).astype(np.float32)
    logits = np.array([shares[i] @ table[buckets[i]] + bias for i in held]).reshape(len(held), len(languages))
    temperature, min_score = 1.0, 0.0
    if len(held):
        def loss(t: float) -> float:
            return -np.log(softmax(logits / t)[np.arange(len(held)), answers[held]] + 1e-9).mean()

        temperature = min((0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.5, 2.0, 3.0), key=loss)
        score, right = softmax(logits / temperature).max(axis=1), logits.argmax(axis=1) == answers[held]
        ranked = np.argsort(-score)
        error_rate = np.cumsum(~right[ranked]) / np.arange(1, len(held) + 1)
        fine = np.flatnonzero(error_rate <= MAX_ERROR)
        min_score = float(score[ranked[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, table, bias, temperature, min_score)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text", out: str = "language") -> DataFrame:
    """Add a struct column: ``lang_pred``, ``score`` (calibrated probability) and ``accepted``.

    A text that is null or has no letter gets ``und`` and score 0, and isn't
    accepted. Every other text gets the likeliest language that the model
    knows; ``accepted`` is false where the score is too low to rely on.
    """
    fields = "struct<best:int,score:double>"

    def identify(column: pa.Array) -> pa.Array:
        chances = softmax(model.logits(column) / model.temperature)
        return pa.StructArray.from_arrays([pa.array(chances.argmax(axis=1).astype(np.int32)),
                                           pa.array(chances.max(axis=1))], ["best", "score"])

    text = F.col(text_col)
    if not model.languages:
        none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
        return docs.withColumn(out, none)
    found = docs.withColumn(out, arrow_udf(identify, fields).asNondeterministic()(text))
    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    names = F.array(*[F.lit(name) for name in model.languages])
    score = F.when(readable, F.col(out).score).otherwise(0.0)
    return found.withColumn(out, F.struct(
        F.when(readable, F.get(names, F.col(out).best)).otherwise(UNDETERMINED).alias("lang_pred"),
        score.alias("score"), (readable & (score >= model.min_score)).alias("accepted")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. Rows whose id has CRC-32 remainder 2 modulo 4 are held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "language.*")
