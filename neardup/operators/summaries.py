"""Stored summaries of vocabularies, which tell sizes and overlaps without reading texts again.

A summary is a theta sketch of the distinct tokens of one collection and day.
Sketches can be united and intersected, so the stored table answers for any
choice of collections and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neardup.functions import text as tx
from neardup.operators.vocabulary import SKETCH_LG_K

DAY_MICROS = 86_400_000_000


def vocabulary_summaries(docs: DataFrame) -> DataFrame:
    """``(collection, day, tokens, has_empty)`` of documents with a collection, by the UTC day of ``ingested_at``.

    ``tokens`` is the sketch. It can't hold the empty token of texts that begin with white space, so that has a column.
    A collection whose documents have no token on a day has an empty sketch.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / DAY_MICROS).cast("int"))
    rows = docs.where("collection is not null").select("collection", day.alias("day"), F.explode_outer(tx.tokens("text")).alias("term"))
    return rows.groupBy("collection", "day").agg(F.theta_sketch_agg("term", SKETCH_LG_K).alias("tokens"),
                                                 F.coalesce(F.max(F.col("term") == ""), F.lit(False)).alias("has_empty"))


def vocabulary_overlap(summaries: DataFrame) -> DataFrame:
    """``(collection_a, collection_b, n_a, n_b, n_shared)`` for every two collections in the given summaries.

    Sizes have a standard error of about 0.4%, and exact values up to 65,536 tokens. The error of ``n_shared`` is as
    small a part of both vocabularies together.
    """
    whole = summaries.groupBy("collection").agg(F.theta_union_agg("tokens", SKETCH_LG_K).alias("tokens"),
                                                F.max("has_empty").cast("int").alias("empty"))
    a, b = (whole.select(*[F.col(c).alias(f"{c}_{side}") for c in whole.columns]) for side in "ab")
    # One row for each collection on both sides, and every pair of them is wanted.
    pairs = a.join(b, F.col("collection_a") < F.col("collection_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("tokens_a", "tokens_b")) + F.least("empty_a", "empty_b")
    return pairs.select("collection_a", "collection_b", *[
        (F.theta_sketch_estimate(f"tokens_{side}") + F.col(f"empty_{side}")).cast("double").alias(f"n_{side}") for side in "ab"],
        shared.cast("double").alias("n_shared"))
