"""Packing incoming files, merging them into the corpus, and clustering the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import lsh
from neardup.operators import validation as vd
from neardup.operators.clusters import cluster_set
from neardup.operators.signatures import minhash_signatures, signature_groups
from neardup.plans import context
from neardup.session import saved, scratch_path
from neardup.sources import files

INCOMING_DIR = "/data/incoming"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return context.read_table(spark, tables_dir, "incoming_files")


def packed_files(spark: SparkSession, tables_dir: str, source_dir: str = INCOMING_DIR) -> DataFrame:
    """``(doc_id, text, modification_time)`` of the readable ``.txt`` files of the listing."""
    d = files.decode_files(files.taken_files(_listing(spark, tables_dir), source_dir))
    return d.where("valid").select("doc_id", "text", "modification_time")


def pack_text_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, text)``: the packed incoming directory."""
    return packed_files(spark, tables_dir).select("doc_id", "text")


def merge_into_corpus(corpus: DataFrame, packed: DataFrame) -> DataFrame:
    """``(doc_id, text, collection, source, updated_at)``: packed files upserted by doc_id.

    Documents that stay keep the ``source`` of ``corpus``, if it has that column.
    """
    stored = F.col("source") if "source" in corpus.columns else F.lit("articles")
    c = corpus.select("doc_id", F.col("text").alias("c_text"), "collection", "ingested_at", stored.alias("c_source"))
    p = packed.select("doc_id", F.col("text").alias("p_text"), "modification_time", F.lit(True).alias("in_p"))
    j = c.join(p, "doc_id", "full")
    from_p = F.coalesce(F.col("in_p"), F.lit(False))
    return j.select("doc_id",
                    F.when(from_p, F.col("p_text")).otherwise(F.col("c_text")).alias("text"),
                    "collection",
                    F.when(from_p, F.lit("incoming")).otherwise(F.col("c_source")).alias("source"),
                    F.when(from_p, F.col("modification_time")).otherwise(F.col("ingested_at")).alias("updated_at"))


def merge_incoming_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current corpus with the packed incoming files upserted by doc_id."""
    return merge_into_corpus(context.corpus(spark, tables_dir), packed_files(spark, tables_dir))


def judged_clusters(docs: DataFrame, k: int = params.K) -> DataFrame:
    """``(members, valid, valid_any, valid_all)``: the LSH clusters of ``docs`` checked by exact similarity."""
    m = context.matching(docs, k, bands=params.BANDS)
    clusters = cluster_set(m.groups, m.matches).members()
    return vd.cluster_verdicts(clusters, docs, [], k).select("members", "valid", "valid_any", "valid_all")


def ingest_and_cluster(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(members, valid, valid_any, valid_all)``: clusters of the merged corpus with their verdicts.

    The merged texts are persisted, since they are signed first and read again to check the clusters.
    """
    return judged_clusters(merge_incoming_files(spark, tables_dir).select("doc_id", "text").persist(), k)


def packed_directory_clusters(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(members, valid, valid_any, valid_all)``: clusters of the incoming directory alone, from its packed records."""
    path = scratch_path(spark, "packed-directory")
    files.write_packed(pack_text_corpus(spark, tables_dir), path)
    return judged_clusters(files.read_packed(spark, path).persist(), k)


def changed_clusters(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(members, change, n_members)``: the clusters found in one of two clusterings only, ``removed`` or ``added``."""
    both = before.select("members", F.lit("removed").alias("change")).union(after.select("members", F.lit("added")))
    once = both.groupBy("members").agg(F.count("*").alias("n"), F.first("change").alias("change")).where("n = 1")
    return once.select("members", "change", F.size("members").cast("long").alias("n_members"))


def with_changes(clusters: DataFrame, changes: DataFrame) -> DataFrame:
    """``(members)``: a stored clustering brought up to date."""
    kept = clusters.select("members").join(changes.where("change = 'removed'"), "members", "left_anti")
    return kept.union(changes.where("change = 'added'").select("members"))


def cluster_changes_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(members, change, n_members)``: clusters that merging the incoming files adds or removes."""
    corpus = context.corpus(spark, tables_dir)
    before, after = (context.matching(docs.select("doc_id", "text"), bands=params.BANDS)
                     for docs in (corpus, merge_into_corpus(corpus, packed_files(spark, tables_dir))))
    return changed_clusters(cluster_set(before.groups, before.matches).members(),
                            cluster_set(after.groups, after.matches).members())


def _matching_groups(packed: DataFrame, corpus: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Members of the files' and of the documents' signature groups, and the matches ``(a, b, agreements)`` between these.

    Both sides are grouped by signature and joined on lossless bands.  Files are
    dealt out first, as a listing may be stored in few pieces and signing is most of the work.
    """
    n, threshold = params.N, params.THRESHOLD
    fg, cg = (signature_groups(saved(minhash_signatures(docs, k), "signatures"), n).saved() for docs in (packed.repartition("doc_id"), corpus))
    left = fg.groups.select(F.col("gid").alias("id"), "signature")
    right = cg.groups.select(F.col("gid").alias("id"), "signature")
    pairs = lsh.bucket_pairs(left, right, n, params.lossless_bands(n, threshold))
    scored = lsh.score_pairs(pairs.select("a", "b"), left, right)
    return fg.members, cg.members, scored.where(F.col("agreements") >= params.min_agreements(n, threshold))


def match_files(packed: DataFrame, corpus: DataFrame, k: int = params.K) -> DataFrame:
    """``(file_id, doc_id, similarity)``: packed files that nearly duplicate stored documents.

    A file is never matched to the stored document of the same name.
    """
    file_members, members, hits = _matching_groups(packed, corpus, k)
    out = (hits.join(file_members.select(F.col("gid").alias("a"), F.col("doc_id").alias("file_id")), "a")
           .join(members.select(F.col("gid").alias("b"), "doc_id"), "b")
           .where(F.col("file_id") != F.col("doc_id")))
    return out.select("file_id", "doc_id", lsh.similarity_of("agreements", params.N))


def nearest_stored(packed: DataFrame, corpus: DataFrame, k: int = params.K) -> DataFrame:
    """``(file_id, doc_id)``: the most similar match of each packed file that has one, ties to the least id.

    Only the document of the file's own name is passed over, so the first two
    documents of each group do, and copies are never listed as pairs.
    """
    file_members, members, hits = _matching_groups(packed, corpus, k)

    def first_two(rows: DataFrame, key: str, *order) -> DataFrame:
        return rows.withColumn("r", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where("r <= 2")

    least = first_two(members, "gid", "doc_id").select(F.col("gid").alias("b"), "doc_id")
    best = first_two(hits.join(least, "b"), "a", F.desc("agreements"), "doc_id").select(F.col("a").alias("gid"), "r", F.col("doc_id").alias("id"))
    found = file_members.join(best, "gid").where("id != doc_id")
    return found.groupBy(F.col("doc_id").alias("file_id")).agg(F.min_by("id", "r").alias("doc_id"))


def match_incoming_files(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(file_id, doc_id, similarity)``: incoming files that nearly duplicate stored documents."""
    return match_files(pack_text_corpus(spark, tables_dir), context.corpus(spark, tables_dir), k)


def audit_files(listing: DataFrame, corpus: DataFrame, source_dir: str) -> DataFrame:
    """``(path, outcome, duplicate_of)`` of every file of a listing, before it is merged into the corpus.

    A file is ``skipped`` by folder or name, ``undecodable``, or packed: then it
    is ``new``, or its name is stored with an ``unchanged`` text or one that is
    ``replaced``. ``duplicate_of`` names the most similar other document, if
    one nearly duplicates the file.
    """
    taken = files.decode_files(files.taken_files(listing.select("path", "content"), source_dir))
    best = nearest_stored(taken.where("valid").select("doc_id", "text"), corpus).select(
        F.col("file_id").alias("doc_id"), F.col("doc_id").alias("duplicate_of"))
    stored = corpus.select("doc_id", F.col("text").alias("stored"))
    outcome = (F.when(~F.col("valid"), "undecodable").when(F.col("stored").isNull(), "new")
               .when(F.col("text") == F.col("stored"), "unchanged").otherwise("replaced"))
    packed = taken.join(stored, "doc_id", "left").join(best, "doc_id", "left").select(
        "path", outcome.alias("outcome"), "duplicate_of")
    return listing.select("path").join(packed, "path", "left").fillna("skipped", ["outcome"])


def incoming_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(path, outcome, duplicate_of)``: what a merge would do with each incoming file."""
    return audit_files(_listing(spark, tables_dir), context.corpus(spark, tables_dir), INCOMING_DIR)


def export_packed_corpus(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the current corpus as packed key/text records and return the records read back.

    Without ``path`` the records go to a fresh folder under the session's
    checkpoint folder.  The row count read back is checked against the corpus.
    """
    docs = context.corpus(spark, tables_dir).select("doc_id", "text")
    target = path or scratch_path(spark, "packed-corpus")
    files.write_packed(docs, target)
    back = files.read_packed(spark, target)
    expected, got = docs.count(), back.count()
    if expected != got:
        raise RuntimeError(f"packed corpus holds {got} records, expected {expected}")
    return back
