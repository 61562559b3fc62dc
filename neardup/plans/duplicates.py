"""Duplicate groups, per-collection duplicate reports and match-quality figures.

Counts of document pairs are computed from signature-group sizes (a pair of
matching groups of sizes p and q stands for p * q document pairs, a group of
size p for p(p - 1) / 2 pairs inside it), so no report expands a family of
copies into its pairs unless the result lists those pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import jaccard as jc
from neardup.operators import lsh
from neardup.operators.clusters import group_edges
from neardup.operators.components import component_labels
from neardup.operators.copies import DistinctTexts, distinct_texts
from neardup.operators.excerpts import containing_pairs
from neardup.operators.hierarchy import joining_levels
from neardup.operators.passages import MIN_TOKENS
from neardup.operators.passages import shared_passages as passages_of
from neardup.operators.signatures import SignatureGroups, minhash_signatures, signature_groups
from neardup.plans import context
from neardup.session import saved


def _pairs_inside(n) -> F.Column:
    c = F.col(n) if isinstance(n, str) else n
    return (c * (c - 1) / 2).cast("long")


# ---------------------------------------------------------------- components

def duplicate_groups(m: context.Matching) -> DataFrame:
    """``(doc_id, group_id, group_size)``: connected components of the match graph."""
    labels = component_labels(m.matches.select("a", "b"))
    g = (m.groups.groups.select("gid", "n_docs")
         .join(labels.select(F.col("node").alias("gid"), "label"), "gid", "left")
         .withColumn("label", F.coalesce("label", "gid")))
    sizes = g.groupBy("label").agg(F.sum("n_docs").cast("long").alias("group_size"))
    signed = (m.groups.members.join(g.select("gid", "label"), "gid").join(sizes, "label")
              .select("doc_id", F.col("label").alias("group_id"), "group_size"))
    unsigned = m.groups.unsigned.select("doc_id", F.col("doc_id").alias("group_id"),
                                        F.lit(1).cast("long").alias("group_size"))
    return signed.unionByName(unsigned)


def connected_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, group_id, group_size)``: disjoint groups joined by chains of matches."""
    return duplicate_groups(context.matching(context.corpus(spark, tables_dir)))


def deduplicated_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(doc_id, collection, text, n_dropped)``: one kept document (the least id) per group."""
    docs = context.corpus(spark, tables_dir)
    groups = duplicate_groups(context.matching(docs))
    kept = groups.where(F.col("doc_id") == F.col("group_id"))
    return (docs.join(kept, "doc_id")
            .select("doc_id", "collection", "text", (F.col("group_size") - 1).alias("n_dropped")))


# ---------------------------------------------------------------- collections

def cross_collection_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id_a, id_b, collection_a, collection_b, similarity)``: matches across two collections."""
    docs = context.corpus(spark, tables_dir)
    m = context.matching(docs)
    coll = docs.select("doc_id", "collection")
    pairs = (m.document_matches()
             .join(coll.select(F.col("doc_id").alias("id_a"), F.col("collection").alias("collection_a")), "id_a")
             .join(coll.select(F.col("doc_id").alias("id_b"), F.col("collection").alias("collection_b")), "id_b"))
    return (pairs.where(F.col("collection_a").isNotNull() & F.col("collection_b").isNotNull()
                        & (F.col("collection_a") != F.col("collection_b")))
            .select("id_a", "id_b", "collection_a", "collection_b", "similarity"))


def collection_duplicate_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(collection, n_docs, n_matched, n_matched_elsewhere, share_matched)`` per collection.

    Per group, the least and greatest non-null collection over its closed
    neighbourhood tell whether a document there matches one of another
    collection; nothing is expanded to document pairs.
    """
    docs = context.corpus(spark, tables_dir)
    m = context.matching(docs)
    mem = m.groups.members.join(docs.select("doc_id", "collection"), "doc_id")
    own = mem.groupBy("gid").agg(F.min("collection").alias("lo"), F.max("collection").alias("hi"))
    edges = group_edges(m.matches)
    degree = edges.groupBy(F.col("src").alias("gid")).agg(F.count("*").alias("deg"))
    reach = (edges.unionByName(m.groups.groups.select(F.col("gid").alias("src"), F.col("gid").alias("dst")))
             .join(own.withColumnRenamed("gid", "dst"), "dst")
             .groupBy(F.col("src").alias("gid")).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    info = (m.groups.groups.select("gid", "n_docs").join(degree, "gid", "left").join(reach, "gid", "left")
            .select("gid", ((F.col("n_docs") > 1) | F.col("deg").isNotNull()).alias("matched"), "lo", "hi"))
    per_doc = docs.select("doc_id", "collection").join(m.groups.members, "doc_id", "left").join(info, "gid", "left")
    c = F.col("collection")
    elsewhere = (c.isNotNull() & F.col("lo").isNotNull()
                 & ((F.col("lo") != c) | (F.col("hi") != c)))
    return (per_doc.groupBy("collection").agg(
        F.count("*").alias("n_docs"),
        F.sum(F.coalesce(F.col("matched"), F.lit(False)).cast("long")).alias("n_matched"),
        F.sum(F.coalesce(elsewhere, F.lit(False)).cast("long")).alias("n_matched_elsewhere"))
        .withColumn("share_matched", F.col("n_matched").cast("double") / F.col("n_docs")))


def collection_pair_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(collection_a, collection_b, lang_a, lang_b, n_pairs)``: matching pairs per collection pair."""
    docs = context.corpus(spark, tables_dir)
    m = context.matching(docs)
    hist = (m.groups.members.join(docs.select("doc_id", "collection"), "doc_id")
            .where(F.col("collection").isNotNull())
            .groupBy("gid", "collection").agg(F.count("*").alias("cnt")))
    ha = hist.select(F.col("gid").alias("a"), F.col("collection").alias("ca"), F.col("cnt").alias("na"))
    hb = hist.select(F.col("gid").alias("b"), F.col("collection").alias("cb"), F.col("cnt").alias("nb"))
    across = (m.matches.select("a", "b").join(ha, "a").join(hb, "b")
              .select("ca", "cb", (F.col("na") * F.col("nb")).alias("n")))
    inside = (ha.join(hb, F.col("a") == F.col("b"))
              .where(F.col("ca") <= F.col("cb"))
              .select("ca", "cb", F.when(F.col("ca") == F.col("cb"), _pairs_inside("na"))
                      .otherwise(F.col("na") * F.col("nb")).alias("n")))
    both = across.unionByName(inside).select(
        F.least("ca", "cb").alias("collection_a"), F.greatest("ca", "cb").alias("collection_b"), "n")
    counts = (both.groupBy("collection_a", "collection_b").agg(F.sum("n").cast("long").alias("n_pairs"))
              .where(F.col("n_pairs") > 0))
    langs = context.collections(spark, tables_dir).select("collection", "lang")
    return (counts
            .join(langs.select(F.col("collection").alias("collection_a"), F.col("lang").alias("lang_a")),
                  "collection_a", "left")
            .join(langs.select(F.col("collection").alias("collection_b"), F.col("lang").alias("lang_b")),
                  "collection_b", "left")
            .select("collection_a", "collection_b", "lang_a", "lang_b", "n_pairs"))


# ---------------------------------------------------------------- pair counts

def _pair_totals(groups: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Document pairs represented by group pairs: ``sum(n_a * n_b)`` per ``layout``."""
    sizes = groups.select("gid", "n_docs")
    return (group_pairs.join(sizes.select(F.col("gid").alias("a"), F.col("n_docs").alias("na")), "a")
            .join(sizes.select(F.col("gid").alias("b"), F.col("n_docs").alias("nb")), "b")
            .groupBy("layout").agg(F.sum(F.col("na") * F.col("nb")).cast("long").alias("pairs")))


def comparison_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparisons and matches of a 20-band LSH run and of a brute-force run, with the band layout."""
    m = context.matching(context.corpus(spark, tables_dir))
    layout = params.band_layout(m.n, params.BANDS)
    mth = params.min_agreements(m.n, m.threshold)
    cand = lsh.group_candidates(m.groups, params.BANDS)
    base = m.groups.groups.agg(F.sum(_pairs_inside("n_docs")).alias("inside"),
                               F.sum("n_docs").alias("signed"))
    inside = base.select(F.coalesce("inside", F.lit(0))).scalar()
    n_cand = _pair_totals(m.groups.groups, cand).select("pairs").scalar()
    n_match = _pair_totals(m.groups.groups, cand.where(F.col("agreements") >= mth)).select("pairs").scalar()
    n_docs = m.docs.agg(F.count("*")).scalar()
    signed = base.select(F.coalesce("signed", F.lit(0))).scalar()
    matches = (F.coalesce(n_match, F.lit(0)) + inside).cast("long")
    lsh_row = base.select(
        F.lit("lsh").alias("method"), n_docs.alias("n_docs"),
        (F.coalesce(n_cand, F.lit(0)) + inside).cast("long").alias("n_pairs"), matches.alias("n_matches"),
        F.lit(layout.rows_per_band).alias("rows_per_band"), F.lit(layout.actual_bands).alias("n_bands"),
        F.lit(layout.approx_threshold).alias("approx_threshold"))
    bf_row = base.select(
        F.lit("brute_force").alias("method"), n_docs.alias("n_docs"),
        _pairs_inside(signed).alias("n_pairs"), matches.alias("n_matches"),
        F.lit(None).cast("int").alias("rows_per_band"), F.lit(None).cast("int").alias("n_bands"),
        F.lit(None).cast("double").alias("approx_threshold"))
    return lsh_row.unionByName(bf_row)


SWEEP_BANDS = [5, 10, 20, 25, 34, 50]


def band_setting_sweep(spark: SparkSession, tables_dir: str, bands: list[int] = SWEEP_BANDS) -> DataFrame:
    """``(bands, actual_bands, n_candidates, n_matches, n_missed)`` for several band counts.

    All layouts share one bucket join, and band counts that cut a signature
    alike share a layout; each distinct group pair is scored once.
    """
    m = context.matching(context.corpus(spark, tables_dir))
    mth = params.min_agreements(m.n, m.threshold)
    ids = m.groups.groups.select(F.col("gid").alias("id"), "signature")
    cuts = {b: params.band_layout(m.n, b) for b in bands}
    layout_of = {cut.rows_per_band: b for b, cut in cuts.items()}
    pairs = lsh.bucket_pairs(ids, None, m.n, list(layout_of.values()))
    scored = lsh.score_pairs(pairs.select("a", "b").distinct(), ids)
    per = pairs.join(scored, ["a", "b"])
    inside = m.groups.groups.agg(F.sum(_pairs_inside("n_docs"))).scalar()
    total = _pair_totals(m.groups.groups, m.matches.withColumn("layout", F.lit(0))).select("pairs").scalar()
    total = F.coalesce(total, F.lit(0)) + F.coalesce(inside, F.lit(0))
    cand = _pair_totals(m.groups.groups, per).withColumnRenamed("pairs", "c")
    hit = _pair_totals(m.groups.groups, per.where(F.col("agreements") >= mth)).withColumnRenamed("pairs", "h")
    layouts = spark.createDataFrame(
        [(b, cut.actual_bands, layout_of[cut.rows_per_band]) for b, cut in cuts.items()],
        "bands int, actual_bands int, layout int")
    out = layouts.join(cand, "layout", "left").join(hit, "layout", "left")
    n_matches = (F.coalesce("h", F.lit(0)) + F.coalesce(inside, F.lit(0))).cast("long")
    return out.select("bands", "actual_bands",
                      (F.coalesce("c", F.lit(0)) + F.coalesce(inside, F.lit(0))).cast("long").alias("n_candidates"),
                      n_matches.alias("n_matches"), (total - n_matches).cast("long").alias("n_missed"))


# ---------------------------------------------------------------- exact Jaccard and quality

def exact_jaccard_pairs(spark: SparkSession, tables_dir: str, k: int = params.K,
                        threshold: float = params.THRESHOLD) -> DataFrame:
    """``(id_a, id_b, jaccard)``: document pairs whose exact shingle Jaccard exceeds the threshold."""
    return jc.similar_document_pairs(context.corpus(spark, tables_dir), threshold, k)


def approx_near_duplicate_pairs(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(id_a, id_b, jaccard)``: every pair with exact Jaccard at least 0.9, with its exact value.

    The prefix-filtered join at 0.9 is exact for that bound and, at a higher
    threshold, fewer leading shingles make it cheaper than the 0.8 join.
    """
    return jc.similar_document_pairs(context.corpus(spark, tables_dir), 0.9, k, inclusive=True)


def _matched_text_pairs(m: context.Matching, bands: list[int]) -> DataFrame:
    """``(layout, id_a, id_b)``: pairs of distinct texts found and matched under each band count."""
    mth = params.min_agreements(m.n, m.threshold)
    ids = m.groups.groups.select(F.col("gid").alias("id"), "signature")
    pairs = lsh.bucket_pairs(ids, None, m.n, bands)
    scored = lsh.score_pairs(pairs.select("a", "b").distinct(), ids).where(F.col("agreements") >= mth)
    found = pairs.join(scored, ["a", "b"]).groupBy("a", "b").agg(F.collect_list("layout").alias("layouts"))
    every = F.array(*[F.lit(b) for b in bands])
    listed = lsh.expand_group_pairs(found, m.groups, ["layouts"], {"layouts": every})
    return listed.select(F.explode("layouts").alias("layout"), "id_a", "id_b")


def lsh_recall_vs_exact(spark: SparkSession, tables_dir: str, bands: list[int] = [5, 10, 20],
                        k: int = params.K) -> DataFrame:
    """``(bands, n_found, n_true, n_both, precision, recall)`` against the exact Jaccard pairs."""
    texts = distinct_texts(context.corpus(spark, tables_dir))
    m = context.matching(texts.docs, k)
    similar = jc.similar_set_pairs(texts.shingle_sets(k), m.threshold).select(F.col("a").alias("id_a"), F.col("b").alias("id_b"))
    truth = texts.counted(similar).persist()
    # Copies are found under every layout and are similar.
    copies = F.coalesce(texts.copies().agg(F.sum("n_pairs")).scalar(), F.lit(0))
    n_true = F.coalesce(truth.agg(F.sum("n_pairs")).scalar(), F.lit(0)) + copies
    found = texts.counted(_matched_text_pairs(m, bands)).join(
        truth.select("id_a", "id_b", F.col("n_pairs").alias("n_similar")), ["id_a", "id_b"], "left")
    per = found.groupBy("layout").agg(F.sum("n_pairs").alias("n_found"), F.sum("n_similar").alias("n_both"))
    lay = spark.createDataFrame([(b,) for b in bands], "layout int")
    out = lay.join(per, "layout", "left").fillna(0, ["n_found", "n_both"]).select(
        F.col("layout").alias("bands"), (F.col("n_found") + copies).alias("n_found"), n_true.alias("n_true"),
        (F.col("n_both") + copies).alias("n_both"))
    return out.withColumns({"precision": F.when(F.col("n_found") > 0, F.col("n_both") / F.col("n_found")),
                            "recall": F.when(F.col("n_true") > 0, F.col("n_both") / F.col("n_true"))})


def lsh_exact_agreement(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(n_matches, n_exact_confirmed, n_at_threshold, precision)``: MinHash matches checked exactly."""
    texts = distinct_texts(context.corpus(spark, tables_dir))
    m = context.matching(texts.docs, k)
    pairs = texts.counted(m.document_matches().select("id_a", "id_b")).unionByName(texts.copies())
    matched = jc.compared_sets(pairs, texts.shingle_sets(k), "id_a", "id_b")
    # Pairs agreeing in exactly m - 1 positions; bands lossless for that many agreements.
    at = params.min_agreements(m.n, m.threshold) - 1
    near = lsh.group_candidates(m.groups, params.agreement_threshold_bands(m.n, at))
    sizes = m.groups.members.join(texts.docs, "doc_id").groupBy("gid").agg(F.sum("n_docs").alias("n_docs"))
    at_threshold = _pair_totals(sizes, near.where(F.col("agreements") == at)).select("pairs").scalar()
    return matched.agg(
        F.coalesce(F.sum("n_pairs"), F.lit(0)).alias("n_matches"),
        F.coalesce(F.sum(F.when(F.col("jaccard") > m.threshold, F.col("n_pairs"))), F.lit(0)).alias("n_exact_confirmed"),
    ).select("n_matches", "n_exact_confirmed", F.coalesce(at_threshold, F.lit(0)).cast("long").alias("n_at_threshold"),
             F.when(F.col("n_matches") > 0, F.col("n_exact_confirmed") / F.col("n_matches")).alias("precision"))


def candidate_jaccard(texts: DistinctTexts, k: int = params.K, least: int = 0, most: int = params.N) -> DataFrame:
    """``(id_a, id_b, agreements, n_pairs, n_common, n_union, jaccard)`` of 20-band candidates among distinct texts.

    Only pairs with ``least`` to ``most`` agreements; a text with copies is paired with itself.
    """
    groups = signature_groups(saved(minhash_signatures(texts.docs, k), "signatures")).saved()
    within = F.col("agreements").between(least, most)
    found = lsh.group_candidates(groups, params.BANDS).where(within)
    pairs = texts.counted(lsh.expand_group_pairs(found, groups, ["agreements"], {"agreements": F.lit(groups.n)}))
    pairs = pairs.unionByName(texts.copies().withColumn("agreements", F.lit(groups.n))).where(within)
    return jc.compared_sets(pairs, texts.shingle_sets(k), "id_a", "id_b").drop("size_a")


def borderline_pairs(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(id_a, id_b, estimate, jaccard, matched, exact_matched, disagree)`` for estimates in [0.7, 0.9]."""
    texts = distinct_texts(context.corpus(spark, tables_dir))
    n = params.N
    rows = texts.expanded(candidate_jaccard(texts, k, round(0.7 * n), round(0.9 * n)))
    matched = F.col("agreements") >= params.min_agreements(n, params.THRESHOLD)
    exact = F.coalesce(F.col("jaccard") > params.THRESHOLD, F.lit(False))
    return rows.select("id_a", "id_b", lsh.similarity_of("agreements", n).alias("estimate"), "jaccard",
                       matched.alias("matched"), exact.alias("exact_matched"), (matched != exact).alias("disagree"))


def estimate_error_histogram(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(bucket, n_pairs, n_matched)``: estimate minus exact Jaccard in 0.05-wide buckets.

    The bucket is computed on exact fractions: ``floor(20 (a/n - c/u))`` is the
    integer floor of ``20 (a u - n c) / (n u)``.
    """
    n = params.N
    rows = candidate_jaccard(distinct_texts(context.corpus(spark, tables_dir)), k).where(F.col("jaccard").isNotNull())
    num = (F.col("agreements") * F.col("n_union") - F.lit(n) * F.col("n_common")) * 20
    den = F.lit(n) * F.col("n_union")
    floor_div = ((num - F.pmod(num, den)) / den).cast("long")
    matched = F.when(F.col("agreements") >= params.min_agreements(n, params.THRESHOLD), F.col("n_pairs")).otherwise(0)
    return rows.groupBy((floor_div / 20.0).alias("bucket")).agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum(matched).alias("n_matched"))


def excerpt_sources(spark: SparkSession, tables_dir: str, k: int = params.K) -> DataFrame:
    """``(doc_id, source_id, containment, jaccard)``: documents mostly contained in a longer one that isn't a near copy.

    The source holds most of the document's shingles; ties go to the more
    similar source, then to the least id.
    """
    texts = distinct_texts(context.corpus(spark, tables_dir))
    pairs = containing_pairs(texts.shingle_sets(k), params.THRESHOLD)
    best = pairs.groupBy(F.col("id_a").alias("gid")).agg(
        F.min(F.struct(-F.col("containment"), -F.col("jaccard"), "id_b", "containment", "jaccard")).alias("best"))
    return texts.members.join(best, "gid").select(
        "doc_id", F.col("best.id_b").alias("source_id"), "best.containment", "best.jaccard")


def close_groups(groups: SignatureGroups, agreements: int) -> DataFrame:
    """``(a, b, agreements)``: all pairs of groups whose signatures agree in at least so many positions.

    A signature counts as a set of positions with their values.  Two that
    agree in enough positions share one of the rarest of these, so values that
    a common passage puts into many signatures are hardly ever joined on.
    """
    ids = groups.groups.select(F.col("gid").alias("id"), "signature")
    items = (ids.select("id", F.posexplode("signature").alias("position", "value"))
             .select("id", F.lit(groups.n).alias("size"), F.xxhash64("position", "value").alias("h")))
    rarest = jc.rarest_items(items, agreements / groups.n)
    near = (rarest.select("h", F.col("id").alias("a")).join(rarest.select("h", F.col("id").alias("b")), "h")
            .where("a < b").select("a", "b").distinct())
    return lsh.score_pairs(near, ids).where(F.col("agreements") >= agreements)


def document_nearest_neighbors(spark: SparkSession, tables_dir: str, top: int = 5,
                               min_similarity: float = 0.5) -> DataFrame:
    """``(doc_id, neighbor_id, rank, similarity)``: each document's most similar others.

    Per signature group only its ``top + 1``
    least ids and each neighbouring group's ``top`` least ids can rank, so
    no group is expanded into pairs.
    """
    groups = signature_groups(saved(minhash_signatures(context.corpus(spark, tables_dir)), "signatures")).saved()
    pairs = close_groups(groups, next(a for a in range(groups.n + 1) if a / groups.n >= min_similarity))
    sim = pairs.select("a", "b", lsh.similarity_of("agreements", groups.n).alias("s"))
    both = sim.unionByName(sim.select(F.col("b").alias("a"), F.col("a").alias("b"), "s"))
    by_id = Window.partitionBy("gid").orderBy("doc_id")
    least_ids = (groups.members.withColumn("r", F.row_number().over(by_id))
                 .where(F.col("r") <= top + 1))
    own = least_ids.select("gid", F.col("doc_id").alias("nb"), F.lit(1.0).alias("s"))
    other = (both.join(least_ids.where(F.col("r") <= top).select(F.col("gid").alias("b"), F.col("doc_id").alias("nb")), "b")
             .select(F.col("a").alias("gid"), "nb", "s"))
    order = Window.partitionBy("gid").orderBy(F.col("s").desc(), F.col("nb"))
    cands = (own.unionByName(other).withColumn("r", F.row_number().over(order))
             .where(F.col("r") <= top + 1).select("gid", "nb", "s"))
    per_doc = (groups.members.join(cands, "gid").where(F.col("nb") != F.col("doc_id")))
    rank = Window.partitionBy("doc_id").orderBy(F.col("s").desc(), F.col("nb"))
    return (per_doc.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= top)
            .select("doc_id", F.col("nb").alias("neighbor_id"), F.col("rank").cast("int"),
                    F.col("s").alias("similarity")))


def duplicate_hierarchy(spark: SparkSession, tables_dir: str, least: int = 50) -> DataFrame:
    """``(doc_id, joined_id, level)``: where each document joins an earlier one as the similarity asked for falls.

    ``level`` is the highest number of agreeing signature positions, from ``least`` on, at which links lead from the
    document to one with a lesser id, and ``joined_id`` the least id reached there. Following ``joined_id`` through
    rows of a level and above gives the duplicate groups at that level, so a threshold can be chosen afterwards.
    """
    groups = signature_groups(saved(minhash_signatures(context.corpus(spark, tables_dir)), "signatures")).saved()
    joined = joining_levels(close_groups(groups, least).withColumnRenamed("agreements", "level"), least, groups.n)
    copies = groups.members.where("doc_id != gid").select("doc_id", F.col("gid").alias("joined_id"), F.lit(groups.n).alias("level"))
    return copies.unionByName(joined.withColumnRenamed("id", "doc_id"))


def shared_passages(spark: SparkSession, tables_dir: str, min_tokens: int = MIN_TOKENS) -> DataFrame:
    """``(doc_id, start_token, end_token, other_id, other_start, n_docs)``: long passages that another document holds word for word."""
    return passages_of(context.corpus(spark, tables_dir).select("doc_id", "text"), min_tokens)


def repeat_aware_duplicates(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """``(id_a, id_b, estimate)``: pairs whose shingles, counted with their repeats, are similar by ``threshold`` or more.

    The similarity is exact up to collisions of 64-bit hashes. Equal texts are compared once.
    """
    texts = distinct_texts(context.corpus(spark, tables_dir))
    pairs = jc.similar_set_pairs(saved(jc.counted_shingle_sets(texts.docs), "counted-shingles"), threshold, inclusive=True)
    found = pairs.select(F.col("a").alias("id_a"), F.col("b").alias("id_b"), F.col("jaccard").alias("estimate"))
    return texts.expanded(found.unionByName(texts.copies().select("id_a", "id_b", F.lit(1.0).alias("estimate"))))
