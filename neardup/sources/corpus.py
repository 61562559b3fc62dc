"""The article log and the current corpus it reduces to.

The packed corpus is kept as a log of file versions: every packing run appends
a row per file, a later row with an edited text is a new version, and a row
with a null text records that the file was removed.  The *current corpus* holds
the latest version of each document that is not removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTICLES_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("collection", T.StringType(), True),
    T.StructField("text", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
])

COLLECTIONS_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("lang", T.StringType(), False),
    T.StructField("opened_at", T.TimestampType(), False),
])


def read_articles(spark: SparkSession, path: str) -> DataFrame:
    """Scan the article log with its declared schema (no inference)."""
    return spark.read.schema(ARTICLES_SCHEMA).parquet(path)


def read_collections(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COLLECTIONS_SCHEMA).parquet(path)


def version_order_key() -> F.Column:
    """Struct whose maximum is the winning version of a document.

    Latest ``ingested_at`` wins; among rows ingested at the same instant a
    removal wins, then the greatest text in code-point order (Spark compares
    strings by their UTF-8 bytes, which is code-point order).  Collection and
    publication time only make the choice deterministic among equal texts.
    """
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("text").isNull().alias("removed"),
        F.col("text").alias("text"),
        F.col("collection").alias("collection"),
        F.col("published_at").alias("published_at"),
    )


def latest_versions(articles: DataFrame, *periods: str) -> DataFrame:
    """One row per doc_id: its winning version, removals included (``removed``).

    With ``periods`` (columns), one row per doc_id and period.

    A ``max`` aggregation rather than a window, so each task combines its own
    rows before the shuffle and a document with very many versions costs one
    row per task, not one sorted partition.  Exact repeated rows cannot change
    a maximum, so they need no separate ``distinct``.
    """
    latest = articles.groupBy("doc_id", *periods).agg(F.max(version_order_key()).alias("v"))
    return latest.select(
        "doc_id",
        *periods,
        F.col("v.collection").alias("collection"),
        F.col("v.text").alias("text"),
        F.col("v.published_at").alias("published_at"),
        F.col("v.ingested_at").alias("ingested_at"),
        F.col("v.removed").alias("removed"),
    )


def current_corpus(articles: DataFrame) -> DataFrame:
    """The current corpus: ``doc_id, collection, text, published_at, ingested_at``."""
    return latest_versions(articles).where(~F.col("removed")).drop("removed")


def load_current_corpus(spark: SparkSession, articles_path: str) -> DataFrame:
    return current_corpus(read_articles(spark, articles_path))


def distinct_versions(articles: DataFrame) -> DataFrame:
    """The article log with exact repeated rows counted once."""
    return articles.distinct()
