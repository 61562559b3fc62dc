"""What earlier versions tell: how duplicated the corpus was at each month's end, and who still carries an old text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import lsh
from neardup.operators.components import component_labels
from neardup.operators.signatures import minhash_signatures, signature_groups
from neardup.plans import context
from neardup.session import saved
from neardup.sources.corpus import latest_versions


def utc_month(instant: str) -> Column:
    """First day of the UTC calendar month, whatever the session's time zone."""
    days = F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")


def monthly_versions(articles: DataFrame) -> DataFrame:
    """``(version, text, month, until)``: texts that were current at a month's end, with the first and last such month."""
    dated = articles.withColumn("month", utc_month("ingested_at"))
    newest = dated.agg(F.max("month")).scalar()
    following = F.lead("month").over(Window.partitionBy("doc_id").orderBy("month"))
    versions = latest_versions(dated, "month").withColumn("until", F.coalesce(F.add_months(following, -1), newest))
    return versions.where("NOT removed").select(F.concat_ws(" ", "month", "doc_id").alias("version"), "text", "month", "until")


def duplication_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(month, n_docs, n_matched, n_groups, share_redundant)`` of the corpus as it stood at each month's end.

    Each version is signed and matched once for all months.  Groups of a month
    are the components of the matches between versions current in it.
    """
    log = context.articles(spark, tables_dir)
    months = log.select(utc_month("ingested_at").alias("month")).distinct()
    versions = monthly_versions(log).persist()
    m = context.matching(versions, id_col="version")
    each_month = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    current = versions.select("version", each_month.alias("month"))
    signed = m.groups.members.withColumnRenamed("doc_id", "version")
    held = (current.join(signed, "version").groupBy("month", "gid").agg(F.count("*").alias("n"))
            .withColumn("node", F.concat_ws(" ", "month", "gid")).persist())
    a = held.select("month", F.col("gid").alias("a"), F.col("node").alias("node_a"))
    b = held.select("month", F.col("gid").alias("b"), F.col("node").alias("node_b"))
    edges = m.matches.join(a, "a").join(b, ["month", "b"]).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    grouped = held.join(component_labels(edges), "node", "left").groupBy("month").agg(
        F.sum("n").alias("n_signed"),
        F.sum(F.when((F.col("n") > 1) | F.col("label").isNotNull(), F.col("n"))).alias("n_matched"),
        F.count_if(F.coalesce("label", "node") == F.col("node")).alias("n_signed_groups"))
    counts = (months.join(current.groupBy("month").agg(F.count("*").alias("n_docs")), "month", "left")
              .join(grouped, "month", "left").fillna(0))
    # A document without a token matches nothing and is a group of its own.
    counts = counts.withColumn("n_groups", F.col("n_docs") - F.col("n_signed") + F.col("n_signed_groups"))
    redundant = F.when(F.col("n_docs") > 0, (F.col("n_docs") - F.col("n_groups")) / F.col("n_docs"))
    return counts.select("month", "n_docs", "n_matched", "n_groups", redundant.alias("share_redundant"))


def superseded_texts(articles: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(version, doc_id, text)``: texts that a document had before, each once; removed documents have old texts only."""
    current = corpus.select("doc_id", F.col("text").alias("current"))
    old = articles.where("text is not null").select("doc_id", "text").distinct().join(current, "doc_id", "left")
    return old.where("current is null or text != current").select(
        F.concat_ws("\u0001", "doc_id", F.sha2("text", 256)).alias("version"), "doc_id", "text")


def superseded_text_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, copy_id, removed, old_similarity, new_similarity)``: documents nearer to another one's old text than to its current one.

    ``copy_id`` still carries what ``doc_id`` has since corrected, or has removed altogether.
    """
    n, threshold = params.N, params.THRESHOLD
    corpus = context.corpus(spark, tables_dir)
    old_texts = saved(superseded_texts(context.articles(spark, tables_dir), corpus), "superseded-texts")
    signatures = saved(minhash_signatures(corpus), "signatures")
    old = signature_groups(saved(minhash_signatures(old_texts, id_col="version"), "old-signatures"), n).saved()
    new = signature_groups(signatures, n).saved()
    left, right = (g.groups.select(F.col("gid").alias("id"), "signature") for g in (old, new))
    pairs = lsh.bucket_pairs(left, right, n, params.lossless_bands(n, threshold)).select("a", "b")
    near = lsh.score_pairs(pairs, left, right).where(F.col("agreements") >= params.min_agreements(n, threshold))

    versions = old.members.withColumnRenamed("doc_id", "version").join(old_texts.select("version", "doc_id"), "version")
    changed = near.join(versions.select(F.col("gid").alias("a"), "doc_id"), "a").groupBy("doc_id", "b").agg(F.max("agreements").alias("old"))
    own = signatures.select("doc_id", F.col("signature").alias("own"), F.lit(True).alias("stored"))
    compared = changed.join(own, "doc_id", "left").join(right.select(F.col("id").alias("b"), "signature"), "b")
    # A current text without a token has no signature and agrees with nothing.
    agreements = F.when(F.col("own").isNotNull(), lsh.agreement_count("own", "signature")).when(F.col("stored").isNotNull(), 0)
    found = compared.withColumn("new", agreements).where("new is null or old > new")
    copies = found.join(new.members.select(F.col("gid").alias("b"), F.col("doc_id").alias("copy_id")), "b").where("copy_id != doc_id")
    return copies.select("doc_id", "copy_id", F.col("new").isNull().alias("removed"), (F.col("old") / n).alias("old_similarity"),
                         (F.col("new") / n).alias("new_similarity"))
