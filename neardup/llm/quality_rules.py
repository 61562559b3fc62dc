"""Quality rules: fixed limits on text measures, then a trained classifier's verdict.

The classifier is a logistic regression on hashed word and character n-grams
(see ``text_classifier``), trained on labelled quality rows and scored in the
same pass over the text that takes the measures.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from neardup.llm import spans, text_classifier
from neardup.llm.columns import free_name
from neardup.plans.context import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# Calibrated probability of good quality below which a document is rejected.
MIN_PROBABILITY = 0.25
# Labelled rows of each kind that the classifier is trained on.
TRAINING_ROWS = 1500

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _sum_inside(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.append(0, np.cumsum(values, dtype=np.int64))
    return sums[ends] - sums[starts]


def _repeated_lines(texts: spans.Texts, words: text_classifier.Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    if not len(starts):
        return np.zeros(len(texts), dtype=np.int64)
    owner = texts.owner(starts)
    following = np.append(starts[1:], len(texts.data))
    ends = np.where(texts.data[following - 1] == 10, following - 1, following)
    wordy = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, owner = starts[wordy], ends[wordy], owner[wordy]
    earlier, _ = spans.repeats(owner, spans.range_hashes(texts.data, starts, ends))
    return spans.counts_by(owner[earlier], len(texts))


def measures(texts: spans.Texts, words: text_classifier.Words) -> list[np.ndarray]:
    """The columns of ``_MEASURES``, one value per text."""
    n = len(texts)
    points = _sum_inside((texts.data & 0xC0) != 0x80, words.starts, words.ends)
    windows, first = spans.window_hashes(words.hashes, words.owner, REPEAT_WINDOW)
    _, repeated = spans.repeats(words.owner[first], windows)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(covered, first[repeated], 1)
    np.add.at(covered, first[repeated] + REPEAT_WINDOW, -1)
    inside = np.cumsum(covered[:-1]) > 0
    return [spans.counts_by(words.owner, n), spans.counts_by(words.owner, n, points).astype(np.int64),
            _sum_inside(_SYMBOLS[texts.data], texts.offsets[:-1], texts.offsets[1:]),
            _repeated_lines(texts, words), spans.counts_by(words.owner[inside], n)]


def _judge(model: text_classifier.TextClassifier):
    fields = ",".join(f"{m}:long" for m in _MEASURES)

    @arrow_udf(f"struct<{fields},log_odds:double>")
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for part in spans.slices(column):
            texts = spans.texts_of(part)
            words = text_classifier.Words.of(texts)
            parts.append([*measures(texts, words), model.log_odds(texts, words)])
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0)] * (len(_MEASURES) + 1)
        kinds = [pa.int64()] * len(_MEASURES) + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)],
                                          [*_MEASURES, "log_odds"])

    return judge.asNondeterministic()  # so that one evaluation serves every field


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> text_classifier.TextClassifier:
    """A classifier of good quality (``labels.quality`` = 1), fitted on about ``rows`` documents of each kind."""
    return text_classifier.fit(text_classifier.labelled_texts(docs, labels, "quality", rows))


def with_verdict(docs: DataFrame, model: text_classifier.TextClassifier, text_col: str = "text",
                 out: str = "quality_rules") -> DataFrame:
    """Add a struct column: the measures, ``base_failed``, ``probability`` and ``kept``.

    White space is space and U+0009 to U+000D. ``n_repeat_words`` counts the
    words inside 5-word windows that occur twice or more in their text. A null
    or empty text has no words and so fails the limits. An existing column
    named ``out`` is replaced.
    """
    judged = docs.withColumn(out, _judge(model)(F.col(text_col)))
    q = F.col(out)
    failed = (q.n_words < MIN_WORDS) | (q.n_repeat_words * 100 > q.n_words * MAX_REPEATED_PERCENT)
    chance = text_classifier.probability(q.log_odds)
    return judged.withColumn(out, F.struct(*[q[m].alias(m) for m in _MEASURES], failed.alias("base_failed"),
                                           chance.alias("probability"),
                                           (~failed & (chance >= MIN_PROBABILITY)).alias("kept")))


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = text_classifier.quality_classifier(spark, tables_dir, TRAINING_ROWS)
    return with_verdict(docs.select("doc_id", "text"), model).select("doc_id", "quality_rules.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass, as learned from the labelled documents of the tables folder."""
    model, verdict = text_classifier.quality_classifier(spark, tables_dir, TRAINING_ROWS), free_name(docs, "verdict")
    return with_verdict(docs, model, out=verdict).where(F.col(verdict).kept).drop(verdict)
