"""Runnable jobs: read the inputs, write the outputs and return the job's figures.

Run one from the command line with ``python -m neardup.plans.jobs <job>
[arguments]``; it prints the figures as one JSON object.  Jobs read the corpus
from an article log or, with ``--packed``, from the records that ``pack`` wrote.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import clusters as cl
from neardup.operators import lsh
from neardup.operators import validation as vd
from neardup.operators import vocabulary as vc
from neardup.plans import context, duplicates
from neardup.plans.ingest import audit_files, changed_clusters, merge_into_corpus, with_changes
from neardup.plans.validation import judged_runs
from neardup.session import saved
from neardup.sources import clusterfiles, files, stored
from neardup.sources.corpus import current_corpus, read_articles
from neardup.streaming import packing
from neardup.streaming.jobs import StreamPaths


def _corpus(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` (and more, from an article log) of every current document."""
    return (files.read_packed(spark, path) if packed else current_corpus(read_articles(spark, path))).persist()


def lsh_clusters_job(spark: SparkSession, k: int, n: int, bands: int, corpus_path: str,
                     output: str, packed: bool = False) -> dict:
    """Cluster the current corpus with banded LSH and write the cluster file."""
    layout = params.band_layout(n, bands)
    m = context.matching(_corpus(spark, corpus_path, packed), k, n, bands=bands)
    cand = lsh.group_candidates(m.groups, bands)
    inside = m.groups.groups.agg(F.sum(F.col("n_docs") * (F.col("n_docs") - 1) / 2)).collect()[0][0] or 0
    sizes = m.groups.groups.select("gid", "n_docs")
    across = (cand.join(sizes.withColumnRenamed("gid", "a").withColumnRenamed("n_docs", "na"), "a")
              .join(sizes.withColumnRenamed("gid", "b").withColumnRenamed("n_docs", "nb"), "b")
              .agg(F.sum(F.col("na") * F.col("nb"))).collect()[0][0] or 0)
    compared = int(inside + across)
    clusters = cl.cluster_set(m.groups, m.matches).members()
    clusterfiles.write_cluster_file(clusters, output)
    return {"rows_per_band": layout.rows_per_band, "actual_bands": layout.actual_bands,
            "approx_threshold": layout.approx_threshold, "n_pairs": compared}


def brute_force_clusters_job(spark: SparkSession, corpus_path: str, output: str, packed: bool = False) -> dict:
    """Cluster the current corpus over every pair (lossless banding) and write the cluster file."""
    m = context.matching(_corpus(spark, corpus_path, packed))
    signed = m.groups.groups.agg(F.sum("n_docs")).collect()[0][0] or 0
    compared = signed * (signed - 1) // 2
    clusterfiles.write_cluster_file(cl.cluster_set(m.groups, m.matches).members(), output)
    return {"n_pairs": compared}


def unigram_counter_job(spark: SparkSession, corpus_path: str, output: str, packed: bool = False) -> dict:
    """Count distinct tokens and write the vocabulary, one term per line."""
    counts = vc.term_counts(vc.token_rows(_corpus(spark, corpus_path, packed))).persist()
    n_terms = counts.count()
    clusterfiles.write_vocabulary(counts, output)
    return {"n_terms": n_terms}


def shingle_counter_job(spark: SparkSession, k: int, corpus_path: str, output: str, packed: bool = False) -> dict:
    """Count distinct k-shingles and write the shingle vocabulary, one shingle per line."""
    counts = vc.term_counts(vc.shingle_rows(_corpus(spark, corpus_path, packed), k)).persist()
    n_terms = counts.count()
    clusterfiles.write_vocabulary(counts, output)
    return {"n_terms": n_terms}


def validate_clusters_job(spark: SparkSession, k: int, corpus_path: str, cluster_file: str,
                          output: str, packed: bool = False) -> dict:
    """Check a cluster file against exact Jaccard; write valid, invalid and set-aside lists."""
    docs = _corpus(spark, corpus_path, packed).select("doc_id", "text")
    lines = spark.read.text(cluster_file).withColumnRenamed("value", "line").withColumn("run_id", F.lit(""))
    sets = vd.with_unknown(clusterfiles.cluster_sets(lines).select("run_id", "members"), docs).persist()
    aside = sets.where(F.size("unknown") > 0)
    verdicts = vd.cluster_verdicts(sets.where(F.size("unknown") == 0).select("run_id", "members"),
                                   docs, ["run_id"], k).persist()
    for flag, folder in ((True, "valid"), (False, "invalid")):
        (verdicts.where(F.col("valid") == flag).select(F.array_join("members", " ").alias("value"))
         .write.mode("overwrite").text(f"{output}/{folder}"))
    aside.select(F.array_join("members", " ").alias("members"), F.array_join("unknown", " ").alias("unknown_ids")) \
        .write.mode("overwrite").parquet(f"{output}/set_aside")
    n_valid = verdicts.where("valid").count()
    n_invalid = verdicts.where("NOT valid").count()
    n_aside = aside.count()
    return {"n_valid": n_valid, "n_invalid": n_invalid, "n_set_aside": n_aside}


def pack_job(spark: SparkSession, source_dir: str, output: str) -> dict:
    """Pack the ``.txt`` files of a directory into key/text records."""
    listing = files.read_file_listing(spark, source_dir)
    counts = files.pack_counts(listing, source_dir).collect()[0]
    files.write_packed(files.pack_files(listing, source_dir), output)
    return {"n_found": counts["n_found"], "n_dropped": counts["n_dropped"] or 0}


def pack_new_job(spark: SparkSession, source_dir: str, store: str) -> dict:
    """Pack the ``.txt`` files that a directory has gained since the last call; the figures count all files so far.

    Files must be moved into the directory whole. Packed texts are under ``packed`` in the store, and paths of
    undecodable files under ``packing/quarantine``.
    """
    side, listings = f"{store}/packing", f"{store}/packing/listings"
    # Files that Spark's source skips reach the stream through listings of their own.
    spark.createDataFrame([], packing.LISTING_SCHEMA).write.mode("append").parquet(listings)
    unusual = files.unusual_files(spark, source_dir)
    if unusual is not None:
        unusual.join(saved(spark.read.parquet(listings).select("path"), "listed"), "path", "left_anti").select(
            "path", "modification_time", "length", "content").write.mode("append").parquet(listings)
    stream = packing.read_file_stream(spark, source_dir).unionByName(packing.read_listing_stream(spark, listings))
    packing.run_file_packing(stream, source_dir, StreamPaths(f"{side}/checkpoint", f"{store}/packed", side))
    return {"n_packed": packing.read_packed_files(spark, f"{store}/packed").count(),
            "n_quarantined": spark.read.parquet(f"{side}/quarantine").count()}


def directory_job(spark: SparkSession, source_dir: str, output: str, k: int = params.K) -> dict:
    """Pack a directory, count its vocabularies, cluster it and check the clusters, all from the packed records."""
    packed, clusters = f"{output}/packed", f"{output}/clusters"
    return {
        "pack": pack_job(spark, source_dir, packed),
        "unigrams": unigram_counter_job(spark, packed, f"{output}/unigrams", packed=True),
        "shingles": shingle_counter_job(spark, k, packed, f"{output}/shingles", packed=True),
        "clusters": lsh_clusters_job(spark, k, params.N, params.BANDS, packed, clusters, packed=True),
        "verdicts": validate_clusters_job(spark, k, packed, clusters, f"{output}/verdicts", packed=True),
    }


def audit_job(spark: SparkSession, source_dir: str, articles_path: str, output: str) -> dict:
    """Write what a merge would do with each ``.txt`` file of a directory; the figures are files by outcome."""
    audit = audit_files(files.read_file_listing(spark, source_dir), _corpus(spark, articles_path), source_dir)
    audit.write.mode("overwrite").parquet(output)
    return {r["outcome"]: r["count"] for r in spark.read.parquet(output).groupBy("outcome").count().collect()}


def corpus_job(spark: SparkSession, articles_path: str, store: str) -> dict:
    """Write the current corpus of an article log as the stored corpus table under ``store``."""
    docs = current_corpus(read_articles(spark, articles_path)).select(
        "doc_id", "text", "collection", F.lit("articles").alias("source"), F.col("ingested_at").alias("updated_at"))
    return {"n_docs": stored.write_next(docs, f"{store}/corpus").count()}


def merge_job(spark: SparkSession, source_dir: str, store: str) -> dict:
    """Merge the ``.txt`` files of a directory into the stored corpus table by name."""
    listing = files.read_file_listing(spark, source_dir)
    counts = files.pack_counts(listing, source_dir).first()
    packed = files.decode_files(files.taken_files(listing, source_dir)).where("valid").select("doc_id", "text", "modification_time")
    corpus = stored.read_latest(spark, f"{store}/corpus")
    if corpus is None:
        corpus = spark.createDataFrame([], "doc_id string, text string, collection string, source string, updated_at timestamp")
    merged = merge_into_corpus(corpus.withColumnRenamed("updated_at", "ingested_at"), packed)
    stored.write_next(merged, f"{store}/corpus")
    replaced = packed.join(corpus.select("doc_id"), "doc_id", "left_semi").count()
    n_packed = counts["n_found"] - (counts["n_dropped"] or 0)
    return {"n_found": counts["n_found"], "n_dropped": counts["n_dropped"] or 0, "inserted": n_packed - replaced, "replaced": replaced}


def refresh_clusters_job(spark: SparkSession, store: str, k: int = params.K) -> dict:
    """Cluster the stored corpus, bring the stored clusters up to date, and write the cluster file and the verdict lists."""
    docs = stored.read_latest(spark, f"{store}/corpus").select("doc_id", "text")
    m = context.matching(docs, k, bands=params.BANDS)
    found = cl.cluster_set(m.groups, m.matches).members()
    before = stored.read_latest(spark, f"{store}/clusters")
    before = found.limit(0) if before is None else before
    changes = saved(changed_clusters(before, found), "cluster-changes")
    clusters = stored.write_next(with_changes(before, changes), f"{store}/clusters")
    clusterfiles.write_cluster_file(clusters, f"{store}/cluster_file")
    verdicts = saved(vd.cluster_verdicts(clusters, docs, [], k), "verdicts")
    stored.write_verdict_lists(verdicts, f"{store}/verdicts")
    n = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    judged = verdicts.agg(*[F.count_if(c).alias(c) for c in ("valid", "valid_any", "valid_all")]).first()
    return {"n_clusters": clusters.count(), "added": n.get("added", 0), "removed": n.get("removed", 0), **judged.asDict()}


def update_job(spark: SparkSession, source_dir: str, store: str) -> dict:
    """The whole way of new files: merge them into the stored corpus, then refresh and check the stored clusters."""
    return {"merge": merge_job(spark, source_dir, store), "clusters": refresh_clusters_job(spark, store)}


def validate_runs_job(spark: SparkSession, tables_dir: str, output: str) -> dict:
    """Write the clusters of all earlier runs as lists by run and verdict; the figures are clusters by run."""
    _, verdicts = judged_runs(spark, tables_dir)
    verdicts = saved(verdicts, "verdicts")
    stored.write_verdict_lists(verdicts, output)
    return {r["run_id"]: r["count"] for r in verdicts.groupBy("run_id").count().collect()}


def deduplicate_job(spark: SparkSession, articles_path: str, output: str) -> dict:
    """Keep the least id of each connected duplicate group; write kept and dropped documents."""
    docs = _corpus(spark, articles_path)
    groups = duplicates.duplicate_groups(context.matching(docs)).persist()
    kept = groups.where(F.col("doc_id") == F.col("group_id"))
    docs.join(kept, "doc_id").select("doc_id", "collection", "text", (F.col("group_size") - 1).alias("n_dropped")) \
        .write.mode("overwrite").parquet(f"{output}/corpus")
    dropped = groups.where(F.col("doc_id") != F.col("group_id")).select("doc_id", F.col("group_id").alias("kept_id"))
    dropped.write.mode("overwrite").parquet(f"{output}/dropped")
    n = dropped.count()
    return {"n_dropped": n}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="neardup.plans.jobs")
    sub = parser.add_subparsers(dest="job", required=True)
    jobs = {
        "lsh-clusters": (lsh_clusters_job, ["k", "n", "bands", "corpus_path", "output"]),
        "brute-force-clusters": (brute_force_clusters_job, ["corpus_path", "output"]),
        "unigram-counter": (unigram_counter_job, ["corpus_path", "output"]),
        "shingle-counter": (shingle_counter_job, ["k", "corpus_path", "output"]),
        "validate-clusters": (validate_clusters_job, ["k", "corpus_path", "cluster_file", "output"]),
        "pack": (pack_job, ["source_dir", "output"]),
        "pack-new": (pack_new_job, ["source_dir", "store"]),
        "directory": (directory_job, ["source_dir", "output"]),
        "audit": (audit_job, ["source_dir", "articles_path", "output"]),
        "corpus": (corpus_job, ["articles_path", "store"]),
        "merge": (merge_job, ["source_dir", "store"]),
        "update": (update_job, ["source_dir", "store"]),
        "validate-runs": (validate_runs_job, ["tables_dir", "output"]),
        "deduplicate": (deduplicate_job, ["articles_path", "output"]),
    }
    for name, (_, arguments) in jobs.items():
        p = sub.add_parser(name)
        for argument in arguments:
            p.add_argument(argument, type=int if argument in ("k", "n", "bands") else str)
        if "corpus_path" in arguments:
            p.add_argument("--packed", action="store_true")
    chosen = vars(parser.parse_args(argv))
    name = chosen.pop("job")
    spark = SparkSession.builder.appName(f"neardup {name}").getOrCreate()
    print(json.dumps(jobs[name][0](spark, **chosen)))


if __name__ == "__main__":
    main(sys.argv[1:])
