"""A training corpus from raw documents: quality filters, near-duplicate removal, packing.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept; the tables folder gives the labels that classifiers learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neardup.llm import near_duplicates, packing, quality_rules, site_quality
from neardup.plans.context import read_table
from neardup.session import scratch_path

STAGES = [
    ("quality rules", quality_rules.keep_good),
    ("quality classifier", site_quality.keep_good),
    ("near duplicates", near_duplicates.keep_first),
    ("packing", packing.pack_with_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written as Parquet before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
