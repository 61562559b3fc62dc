"""Human pair judgements: consensus, judge reliability and match quality against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import jaccard as jc
from neardup.operators import lsh
from neardup.operators.signatures import minhash_signatures, signature_groups
from neardup.operators.storymodel import story_probabilities, text_evidence, with_evidence
from neardup.plans import context
from neardup.session import saved


def latest_verdicts(judgements: DataFrame) -> DataFrame:
    """``(judge, id_a, id_b, verdict)``: each judge's latest verdict per unordered pair.

    Copies of a judgement (same ``judgement_id``) count once, skipped pairs
    (null verdict) and pairs naming one document twice are dropped; the latest
    verdict is the greatest ``(judged_at, judgement_id)``, taken by a ``max``
    aggregation rather than a window.
    """
    j = (judgements.dropDuplicates(["judgement_id"])
         .where(F.col("same_story").isNotNull() & (F.col("doc_a") != F.col("doc_b"))))
    j = j.select("judge", F.least("doc_a", "doc_b").alias("id_a"), F.greatest("doc_a", "doc_b").alias("id_b"),
                 F.struct("judged_at", "judgement_id", "same_story").alias("v"))
    return (j.groupBy("judge", "id_a", "id_b").agg(F.max("v").alias("v"))
            .select("judge", "id_a", "id_b", F.col("v.same_story").alias("verdict")))


def consensus_of(verdicts: DataFrame) -> DataFrame:
    yes = F.sum(F.col("verdict").cast("long"))
    no = F.sum((~F.col("verdict")).cast("long"))
    agg = verdicts.groupBy("id_a", "id_b").agg(yes.alias("n_yes"), no.alias("n_no"))
    return agg.select(
        "id_a", "id_b", "n_yes", "n_no",
        F.when(F.col("n_yes") > F.col("n_no"), True).when(F.col("n_no") > F.col("n_yes"), False)
        .otherwise(F.lit(None).cast("boolean")).alias("consensus"),
        ((F.col("n_yes") > 0) & (F.col("n_no") > 0)).alias("conflict"))


def _judgements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.read_table(spark, tables_dir, "pair_judgements")


def judgement_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_a, id_b, n_yes, n_no, consensus, conflict)``: one verdict per judged pair."""
    return consensus_of(latest_verdicts(_judgements(spark, tables_dir)))


def judge_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(judge, n_verdicts, n_scored, n_agree, agreement)``: how often each judge meets the consensus."""
    v = latest_verdicts(_judgements(spark, tables_dir))
    c = consensus_of(v).select("id_a", "id_b", "consensus")
    j = v.join(c, ["id_a", "id_b"])
    return (j.groupBy("judge").agg(
        F.count("*").alias("n_verdicts"),
        F.count("consensus").alias("n_scored"),
        F.sum((F.col("verdict") == F.col("consensus")).cast("long")).alias("n_agree"))
        .select("judge", "n_verdicts", "n_scored", F.coalesce("n_agree", F.lit(0)).cast("long").alias("n_agree"),
                F.when(F.col("n_scored") > 0, F.col("n_agree") / F.col("n_scored")).alias("agreement")))


def _decided_pairs(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    """Pairs of these documents on which the judges have come to a verdict."""
    c = judgement_consensus(spark, tables_dir).where(F.col("consensus").isNotNull())
    ids = docs.select("doc_id")
    return (c.join(ids.withColumnRenamed("doc_id", "id_a"), "id_a", "left_semi")
            .join(ids.withColumnRenamed("doc_id", "id_b"), "id_b", "left_semi"))


def judged_pairs(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(id_a, id_b, consensus, agreements, jaccard)`` for decided pairs of current documents."""
    docs = context.corpus(spark, tables_dir)
    c = _decided_pairs(spark, tables_dir, docs)
    judged = c.select(F.explode(F.array("id_a", "id_b")).alias("doc_id")).distinct()
    docs = docs.join(judged, "doc_id", "left_semi")
    sigs = minhash_signatures(docs)
    sa = sigs.select(F.col("doc_id").alias("id_a"), F.col("signature").alias("sa"))
    sb = sigs.select(F.col("doc_id").alias("id_b"), F.col("signature").alias("sb"))
    scored = c.join(sa, "id_a").join(sb, "id_b").withColumn(
        "agreements", F.when(F.col("sa").isNull() | F.col("sb").isNull(), F.lit(None).cast("int"))
        .otherwise(lsh.agreement_count("sa", "sb")))
    return jc.pair_jaccard(scored.select("id_a", "id_b", "consensus", "agreements"), jc.shingle_sets(docs, k))


def judged_pair_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(method, n_pairs, tp, fp, fn, precision, recall)`` of MinHash and exact matching."""
    p = judged_pairs(spark, tables_dir)
    mth = params.min_agreements(params.N, params.THRESHOLD)
    rows = []
    for method, pred in (("minhash", F.coalesce(F.col("agreements") >= mth, F.lit(False))),
                         ("jaccard", F.coalesce(F.col("jaccard") > params.THRESHOLD, F.lit(False)))):
        t = F.col("consensus")
        rows.append(p.agg(
            F.count("*").alias("n_pairs"),
            F.coalesce(F.sum((pred & t).cast("long")), F.lit(0)).alias("tp"),
            F.coalesce(F.sum((pred & ~t).cast("long")), F.lit(0)).alias("fp"),
            F.coalesce(F.sum((~pred & t).cast("long")), F.lit(0)).alias("fn"))
            .select(F.lit(method).alias("method"), "*"))
    out = rows[0].unionByName(rows[1])
    return out.select("method", "n_pairs", "tp", "fp", "fn",
                      F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                      F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"))


def fit_match_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(threshold, tp, fp, fn, f1, best)`` for thresholds 0.00, 0.01, ..., 1.00.

    Pairs are first counted per agreement level (0..n); a threshold t = j / n
    predicts a match for levels above j, so each threshold's counts are
    running sums over at most n + 1 levels.
    """
    n = params.N
    p = judged_pairs(spark, tables_dir).select(F.coalesce("agreements", F.lit(0)).alias("a"), "consensus")
    hist = p.groupBy("a").agg(F.sum(F.col("consensus").cast("long")).alias("pos"),
                              F.sum((~F.col("consensus")).cast("long")).alias("neg"))
    levels = spark.range(0, n + 1).select(F.col("id").cast("int").alias("j"))
    above = Window.orderBy(F.col("j").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per = (levels.join(F.broadcast(hist), levels["j"] == hist["a"], "left")
           .select("j", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg")))
    total_pos = per.agg(F.sum("pos")).scalar()
    cum = per.select("j", F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("tp"),
                     F.coalesce(F.sum("neg").over(above), F.lit(0)).alias("fp"))
    cum = cum.select((F.col("j") / F.lit(float(n))).alias("threshold"), F.col("tp").cast("long"),
                     F.col("fp").cast("long"), (total_pos - F.col("tp")).cast("long").alias("fn"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = cum.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom))
    best = scored.agg(F.max("f1")).scalar()
    return scored.withColumn("best", F.coalesce(F.col("f1") == best, F.lit(False)))


def learned_story_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_a, id_b, consensus, score)``: how likely each judged or candidate pair carries the same story.

    Candidates are the pairs that share a band of their signatures. ``consensus`` is null for pairs without a verdict.
    """
    docs = context.corpus(spark, tables_dir)
    texts = saved(text_evidence(docs), "text-evidence")
    judged = saved(_decided_pairs(spark, tables_dir, docs).select("id_a", "id_b", "consensus"), "decided-pairs")
    groups = signature_groups(texts.select("doc_id", "signature")).saved()
    candidates = lsh.expand_group_pairs(lsh.group_candidates(groups), groups, [], {})
    pairs = candidates.union(judged.select("id_a", "id_b")).distinct().join(judged, ["id_a", "id_b"], "left")
    return story_probabilities(with_evidence(pairs, texts)).select("id_a", "id_b", "consensus", "score")
