"""Quality classification that also weighs where a document comes from.

A text classifier gives each document's own evidence.  Hierarchical empirical
Bayes adds its site's: the share of good documents among a host's labelled rows
is shrunk toward the global share, and a path's share toward its host's.  How
strongly follows from how much hosts differ beyond chance, so a host with few
labels stays close to the prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup.llm import spans, text_classifier
from neardup.llm.columns import free_name
from neardup.plans.context import read_table
from neardup.session import scratch_path

# Probability of good quality below which a document is rejected.
MIN_PROBABILITY = 0.25
TRAINING_ROWS = 1500
# Least and greatest weight of a prior, in labelled documents.
PRIOR_RANGE = (5.0, 1000.0)


def _log_odds(share: Column) -> Column:
    return F.log(share / (F.lit(1.0) - share))


def _prior_strength(groups: DataFrame) -> tuple[float, float]:
    """Overall share of good rows, and how many rows the prior counts as (method of moments).

    ``groups`` has ``n`` and ``good`` for each group.
    """
    row = groups.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("groups"),
                     F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"),
                     F.sum(F.col("n") * F.col("n")).alias("n2")).first()
    if not row.n:
        return 0.5, PRIOR_RANGE[0]
    share = (row.good + 1.0) / (row.n + 2.0)
    chance = share * (1 - share)
    spread = row.squares - row.good**2 / row.n
    between = (spread - (row.groups - 1) * chance) / max(1e-9, row.n - row.n2 / row.n)
    return share, min(PRIOR_RANGE[1], max(PRIOR_RANGE[0], chance / between - 1 if between > 0 else PRIOR_RANGE[1]))


def _prior_within(hosts: DataFrame) -> float:
    """How many rows a host's share counts as for its paths, from how much paths differ within their hosts."""
    own = F.col("good") / F.col("n")
    row = hosts.agg(F.sum(F.col("squares") - F.col("good") * own).alias("spread"), F.sum((F.col("paths") - 1) * own * (1 - own)).alias("chance"),
                    F.sum(F.col("n") - F.col("n2") / F.col("n")).alias("weight"), F.sum(F.col("n") * own * (1 - own)).alias("all"),
                    F.sum("n").alias("n")).first()
    if not row.n or not row["all"]:
        return PRIOR_RANGE[1]
    between = (row.spread - row.chance) / max(1e-9, row.weight)
    return min(PRIOR_RANGE[1], max(PRIOR_RANGE[0], row["all"] / row.n / between - 1 if between > 0 else PRIOR_RANGE[1]))


def site_evidence(labelled: DataFrame) -> DataFrame:
    """``host, path, site_log_odds`` from ``host, path, label`` rows: each path's posterior against the global share.

    A row with a null path has the host's own, for its paths without labels.
    """
    paths = labelled.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("label").alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count("*").alias("paths"),
                                      F.sum(F.col("good") * F.col("good") / F.col("n")).alias("squares"),
                                      F.sum(F.col("n") * F.col("n")).alias("n2"))
    share, host_prior = _prior_strength(hosts)
    path_prior = _prior_within(hosts)
    of_host = hosts.select("host", ((F.col("good") + share * host_prior) / (F.col("n") + host_prior)).alias("host_share"))
    posterior = (F.col("good") + F.col("host_share") * path_prior) / (F.col("n") + path_prior)
    shares = paths.join(of_host, "host").select("host", "path", posterior.alias("share")).union(
        of_host.select("host", F.lit(None).cast("string"), "host_share"))
    return shares.select("host", "path", (_log_odds(F.col("share")) - _log_odds(F.lit(share))).alias("site_log_odds"))


@dataclass
class SiteQuality:
    """What labelled documents teach: a text classifier, and a table of site evidence."""

    classifier: text_classifier.TextClassifier
    sites: DataFrame


def _place(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def learn(docs: DataFrame, labels: DataFrame, host_col: str = "source", path_col: str = "lang",
          id_col: str = "doc_id", text_col: str = "text", rows: int = TRAINING_ROWS,
          classifier: text_classifier.TextClassifier | None = None) -> SiteQuality:
    """Learn from ``labels``, which has ``quality`` 0 or 1 for some ids of ``docs``.

    The classifier, unless one is given, is fitted on about ``rows`` documents of each kind; the site
    evidence counts all labels.
    """
    model = classifier or text_classifier.fit(text_classifier.labelled_texts(docs, labels, "quality", rows, id_col, text_col))
    known = labels.select(F.col(id_col).alias("id"), F.col("quality").alias("label")).where("label in (0, 1)")
    places = docs.select(F.col(id_col).alias("id"), _place(host_col).alias("host"), _place(path_col).alias("path"))
    # Written, so that the planner sees its true size and sends it whole to the documents only while it is small.
    path = scratch_path(docs.sparkSession, "site-evidence")
    site_evidence(places.join(known, "id")).write.parquet(path)
    return SiteQuality(model, docs.sparkSession.read.parquet(path))


def with_quality(docs: DataFrame, learned: SiteQuality, host_col: str = "source", path_col: str = "lang",
                 text_col: str = "text", out: str = "site_quality") -> DataFrame:
    """Add a struct column: ``text_log_odds``, ``site_log_odds``, ``probability`` and ``kept``.

    A missing host or path counts as an empty one. A path without labels has
    its host's evidence, and a host without labels adds nothing. A null text is judged as an empty one. An existing column
    named ``out`` is replaced.
    """
    model = learned.classifier

    def score(column: pa.Array) -> pa.Array:
        return spans.by_slice(column, lambda t: model.log_odds(t, text_classifier.Words.of(t)))

    # Everything the joins need stands in structs of free names, so that no input column clashes.
    own, near, any_ = (free_name(docs, n) for n in ("text_score", "path_site", "host_site"))
    scored = docs.withColumn(own, spans.double_udf(score)(F.col(text_col)))
    paths = learned.sites.where("path is not null").select(F.struct("host", "path", "site_log_odds").alias(near))
    hosts = learned.sites.where("path is null").select(F.struct("host", "site_log_odds").alias(any_))
    joined = scored.join(paths, (_place(host_col) == F.col(near).host) & (_place(path_col) == F.col(near).path), "left")
    joined = joined.join(hosts, _place(host_col) == F.col(any_).host, "left")
    site = F.coalesce(F.col(near).site_log_odds, F.col(any_).site_log_odds, F.lit(0.0))
    chance = text_classifier.probability(F.col(own) + site)
    return joined.withColumn(out, F.struct(
        F.col(own).alias("text_log_odds"), site.alias("site_log_odds"), chance.alias("probability"),
        (chance >= MIN_PROBABILITY).alias("kept"))).drop(own, near, any_)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, with the text's and the site's part in it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return with_quality(docs, learn(docs, read_table(spark, tables_dir, "labels"))).select("doc_id", "site_quality.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents judged good, with site evidence, as learned from the labelled documents of the tables folder."""
    model, verdict = text_classifier.quality_classifier(spark, tables_dir, TRAINING_ROWS), free_name(docs, "verdict")
    learned = learn(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")), classifier=model)
    return with_quality(docs, learned, out=verdict).where(F.col(verdict).kept).drop(verdict)
