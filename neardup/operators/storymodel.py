"""How likely two documents carry the same story, learned from judged pairs.

The evidence of a pair is what its texts share: five-word shingles, single
words, and their length.  A logistic regression turns it into a probability.
Judged pairs are dealt to folds by a hash of their ids, and a fold is scored by
a model of the other folds, so no verdict has a say in the score of its own pair.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neardup import params
from neardup.functions import text as tx
from neardup.functions.signature import minhash_signature
from neardup.operators.lsh import agreement_count
from neardup.session import saved

FOLDS = 5
EVIDENCE = ["shared_shingles", "shared_words", "length_ratio"]


def text_evidence(docs: DataFrame, k: int = params.K, n: int = params.N, seed: int = params.SEED) -> DataFrame:
    """``(doc_id, signature, words, n_tokens)``: signatures of the shingles and of the single words of each text."""
    return docs.select("doc_id", minhash_signature("text", k, n, seed).alias("signature"),
                       minhash_signature("text", 1, n, seed).alias("words"), F.size(tx.tokens("text")).alias("n_tokens"))


def with_evidence(pairs: DataFrame, texts: DataFrame, n: int = params.N) -> DataFrame:
    """The ``(id_a, id_b, ...)`` pairs with the columns of ``EVIDENCE``, each from 0 to 1; texts without tokens share nothing."""
    a, b = (texts.select(F.col("doc_id").alias(f"id_{side}"), *[F.col(c).alias(f"{c}_{side}") for c in ("signature", "words", "n_tokens")])
            for side in "ab")
    joined = pairs.join(a, "id_a").join(b, "id_b")
    return joined.select(
        *pairs.columns,
        F.coalesce(agreement_count("signature_a", "signature_b") / n, F.lit(0.0)).alias("shared_shingles"),
        F.coalesce(agreement_count("words_a", "words_b") / n, F.lit(0.0)).alias("shared_words"),
        (F.least("n_tokens_a", "n_tokens_b") / F.greatest("n_tokens_a", "n_tokens_b", F.lit(1))).alias("length_ratio"))


def _probability(judged: DataFrame) -> Column:
    """The probability that a model of the judged pairs gives to a row with the same evidence; one half if there are none."""
    if judged.isEmpty():
        return F.lit(0.5)
    rows = VectorAssembler(inputCols=EVIDENCE, outputCol="features").transform(judged.withColumn("label", F.col("consensus").cast("double")))
    model = LogisticRegression(family="binomial", regParam=0.001).fit(rows)
    if math.isinf(model.intercept):  # all verdicts are the same
        return F.lit(float(model.intercept > 0))
    score = F.lit(model.intercept)
    for name, weight in zip(EVIDENCE, model.coefficients):
        score = score + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-score))


def story_probabilities(pairs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """The pairs with a ``score``; those with a ``consensus`` teach the model, and are scored without their own fold."""
    pairs = saved(pairs.withColumn("fold", F.when(F.col("consensus").isNotNull(), F.pmod(F.xxhash64("id_a", "id_b"), F.lit(folds)))), "pair-evidence")
    judged = pairs.where("consensus is not null").persist()
    score = _probability(judged)
    for fold in range(folds):
        score = F.when(F.col("fold") == fold, _probability(judged.where(F.col("fold") != fold))).otherwise(score)
    judged.unpersist()
    return pairs.withColumn("score", score).drop("fold")
