"""Exact Jaccard similarity of shingle sets, for given pairs and as a self-join.

``J(A, B) = |A ∩ B| / |A ∪ B|`` of the distinct shingle sets, null when both
sets are empty (so it never passes a threshold).

The self-join finds every pair above a threshold without comparing all pairs.
It uses prefix filtering (Chaudhuri et al., ICDE 2006; Vernica et al.,
SIGMOD 2010): put shingles in one order, frequent ones last; two sets with
``J >= t`` must share a shingle among the first ``|A| - ceil(t|A|) + 1`` of
each, and their sizes must be within a factor t.  Candidates come from an
equi-join on prefix shingles and are verified exactly.  Documents with equal
normalized text have equal sets, so they are collapsed into one
representative first; copies never square into pairs inside the join.
The self-join holds each shingle as a 64-bit hash.  That two different shingles
of one pair share a hash has a chance of about 1 in 10^13 at 1,000 shingles each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neardup import params
from neardup.functions import text as tx
from neardup.session import saved

# Margin subtracted from thresholds when sizing prefixes, so rounding can only lengthen them.
EPS = 1e-9


def shingle_sets(docs: DataFrame, k: int = params.K, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, sset)``: distinct shingles of each document."""
    d = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    return tx.with_shingles(d, k, "_text", "sh").select("doc_id", F.array_distinct("sh").alias("sset"))


# Sets whose items one task puts in order.
SETS_PER_TASK = 2048


def ordering_tasks(sets: DataFrame) -> int:
    """How many tasks to spread ``sets`` over, so that the items of each task's sets fit in its memory."""
    return max(sets.sparkSession.sparkContext.defaultParallelism, sets.count() // SETS_PER_TASK + 1)


def hashed_shingles(norm: Column, k: int = params.K) -> Column:
    """The distinct shingles of a normalized text, each as 64 bits: a fifth of the memory of their texts."""
    return F.transform(F.array_distinct(tx.shingles_of_normalized(norm, k)), lambda shingle: F.xxhash64(shingle))


def counted_shingle_sets(docs: DataFrame, k: int = params.K) -> DataFrame:
    """``(id, sset)`` of ``doc_id, text``: a 64-bit item for each occurrence of a shingle, numbered among its equals.

    The Jaccard similarity of two such sets is the sum of the smaller numbers of
    occurrences of each shingle over the sum of the larger ones.  Shingles stay in the task that holds their document.
    """
    own_task = docs.select(F.col("doc_id").alias("id"), "text").repartition(ordering_tasks(docs), "id")
    terms = tx.with_shingles(own_task, k, "text", "sh").select("id", F.explode("sh").alias("term")).select("id", F.xxhash64("term").alias("h"))
    counts = terms.groupBy("id", "h").agg(F.count("*").alias("n"))
    items = counts.select("id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("i"), "h")
    return items.groupBy("id").agg(F.collect_list(F.xxhash64("h", "i")).alias("sset"))


def jaccard_columns(a: Column, b: Column) -> list[Column]:
    """``n_common, n_union, jaccard`` of two arrays without repeats."""
    common = F.size(F.array_intersect(a, b)).cast("long")
    union = F.size(a) + F.size(b) - common
    return [common.alias("n_common"), union.alias("n_union"),
            F.when(union > 0, common.cast("double") / union.cast("double")).alias("jaccard")]


def pair_jaccard(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Attach ``n_common, n_union, jaccard`` to ``(id_a, id_b, ...)`` pairs."""
    sa = sets.select(F.col("doc_id").alias("id_a"), F.col("sset").alias("sa"))
    sb = sets.select(F.col("doc_id").alias("id_b"), F.col("sset").alias("sb"))
    return (pairs.join(sa, "id_a").join(sb, "id_b")
            .select(*pairs.columns, *jaccard_columns(F.col("sa"), F.col("sb"))))


def _digested_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, norm, digest)``, persisted; texts without tokens share an empty digest."""
    d = docs.select(F.col(id_col).alias("doc_id"), tx.normalized_text(F.col(text_col)).alias("norm"))
    return d.withColumn("digest", F.coalesce(F.sha2("norm", 256), F.lit(""))).persist()


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"):
    """Collapse documents with equal normalized text.

    Returns ``(groups, members)``: ``groups`` is ``gid, norm, n_docs`` (gid the
    least doc_id) and ``members`` is ``doc_id, gid``.  Texts are told apart by
    their SHA-256 digest, so each is moved at most once, and only digests are
    moved for ``members``.  Documents without tokens share one group.
    """
    d = _digested_texts(docs, id_col, text_col)
    groups = d.groupBy("digest").agg(F.min("doc_id").alias("gid"), F.first("norm").alias("norm"), F.count("*").alias("n_docs"))
    members = d.select("doc_id", "digest").join(groups.select("digest", "gid"), "digest").select("doc_id", "gid")
    return groups.select("gid", "norm", "n_docs"), members


def text_groups_in_place(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``(groups, members)`` of ``text_groups`` for ``doc_id, text`` with no id twice, without moving texts to group them.

    Only digests are moved.  The text of a group is that of its least document,
    found by id, so texts dealt out by ``doc_id``, as the current corpus is, stay
    where they are, also when they are joined by ``gid`` later on.
    """
    d = _digested_texts(docs)
    found = d.groupBy("digest").agg(F.min("doc_id").alias("gid"), F.count("*").alias("n_docs")).persist()
    members = d.select("doc_id", "digest").join(found.select("digest", "gid"), "digest").select("doc_id", "gid")
    groups = d.select(F.col("doc_id").alias("gid"), "norm").join(found.select("gid", "n_docs"), "gid")
    return groups.select("gid", "norm", "n_docs"), members


def prefix_length(size: Column, threshold: float) -> Column:
    t = max(threshold - EPS, 0.0)
    return (size - F.ceil(size.cast("double") * F.lit(t)) + 1).cast("int")


def item_hashes(sets: DataFrame) -> DataFrame:
    """``(id, size, h)``: a row with a 64-bit hash for each item of each set of ``id, sset``."""
    return (sets.select("id", F.size("sset").alias("size"), F.explode("sset").alias("item"))
            .select("id", "size", F.xxhash64("item").alias("h")))


def rarest_items(items: DataFrame, threshold: float) -> DataFrame:
    """Of each set's ``items`` (``id, size, h``), the few rarest, with their ``place`` (from 1) in rare-first order.

    A set that shares at least the ``threshold`` part of its items with another
    shares one of these.  Items that no other set holds take their places but
    are left out of the result.
    """
    holders = items.groupBy("h").agg(F.count("*").alias("n_holders"))
    rare_first = Window.partitionBy("id").orderBy("n_holders", "h")
    placed = items.join(holders, "h").withColumn("place", F.row_number().over(rare_first))
    return placed.where((F.col("place") <= prefix_length(F.col("size"), threshold)) & (F.col("n_holders") > 1)).select(
        "id", "size", "h", "place")


# Sets that are counted to tell which items are frequent, and how many of those items are known to every task.
COUNTED_SETS = 20_000
FREQUENT_ITEMS = 100_000

def leading_items(sets: DataFrame, threshold: float) -> DataFrame:
    """``(id, size, n_leading, h)``: the first few items of each set, in one order for all sets.

    A set that shares at least the ``threshold`` part of its items with another shares one of these.  Any order gives this guarantee, so items come by hash,
    and only frequent ones, found in some of the sets, come last.  No item leaves the task of its set for that.
    """
    n_sets = sets.count()
    part = F.pmod(F.xxhash64("id"), F.lit(n_sets // COUNTED_SETS + 1)) == 0
    held = item_hashes(sets.where(part))
    frequent = (held.groupBy("h").agg(F.count("*").alias("n_holders")).where("n_holders > 1")
                .orderBy(F.desc("n_holders"), "h").limit(FREQUENT_ITEMS))
    every = item_hashes(sets.repartition(ordering_tasks(sets), "id"))
    in_order = Window.partitionBy("id").orderBy(F.coalesce("n_holders", F.lit(0)), "h")
    placed = every.join(F.broadcast(frequent), "h", "left").withColumn("place", F.row_number().over(in_order))
    leading = placed.withColumn("n_leading", prefix_length(F.col("size"), threshold))
    return leading.where("place <= n_leading").select("id", "size", "n_leading", "h")


def compared_sets(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with ``size_a, n_common, n_union, jaccard`` of the sets that ``a`` and ``b`` name."""
    sa = sets.select(F.col("id").alias(a), F.col("sset").alias("sa"))
    sb = sets.select(F.col("id").alias(b), F.col("sset").alias("sb"))
    return pairs.join(sa, a).join(sb, b).select(
        *pairs.columns, F.size("sa").cast("long").alias("size_a"), *jaccard_columns(F.col("sa"), F.col("sb")))


def similar_set_pairs(sets: DataFrame, threshold: float, inclusive: bool = False) -> DataFrame:
    """``(a, b, n_common, n_union, jaccard)`` with ``a < b`` and J above (or at) the threshold.

    ``sets`` holds ``(id, sset)``; empty sets never pair.  They are read several times, so they should be saved.
    """
    leading = saved(leading_items(sets, threshold), "leading-items")
    lo = max(threshold - EPS, 0.0)
    shared = (leading.select(F.col("id").alias("a"), F.col("size").alias("la"), F.col("n_leading").alias("pa"), "h")
              .join(leading.select(F.col("id").alias("b"), F.col("size").alias("lb"), F.col("n_leading").alias("pb"), "h"), "h")
              .where((F.col("a") < F.col("b")) & (F.least("la", "lb").cast("double") >= F.lit(lo) * F.greatest("la", "lb"))))
    # Common items that are not among the leading ones of both come after the leading ones of one of the two sets.
    rest = F.greatest(F.col("la") - F.col("pa"), F.col("lb") - F.col("pb"))
    enough = F.lit(lo / (1 + lo)) * (F.col("la") + F.col("lb"))
    cand = (shared.groupBy("a", "b").agg(F.count("*").alias("n_shared"), F.first(rest).alias("rest"), F.first(enough).alias("enough"))
            .where("n_shared + rest >= enough").select("a", "b"))
    scored = compared_sets(cand, sets, "a", "b").drop("size_a")
    keep = F.col("jaccard") >= threshold if inclusive else F.col("jaccard") > threshold
    return scored.where(keep)


def similar_document_groups(docs: DataFrame, threshold: float, k: int = params.K,
                            inclusive: bool = False):
    """Exact similar pairs between groups of documents with equal text.

    Returns ``(groups, members, pairs)``: ``groups`` is ``gid, n_docs, n_set``
    (size of the shingle set), ``members`` is ``doc_id, gid`` and ``pairs`` is
    ``a, b, n_common, n_union, jaccard`` over group ids.
    """
    groups, members = text_groups(docs)
    sets = saved(groups.select("gid", "n_docs", hashed_shingles(F.col("norm"), k).alias("sset")), "text-groups")
    pairs = similar_set_pairs(sets.select(F.col("gid").alias("id"), "sset"), threshold, inclusive)
    return sets.select("gid", "n_docs", F.size("sset").cast("long").alias("n_set")), members, pairs


def similar_document_pairs(docs: DataFrame, threshold: float, k: int = params.K,
                           inclusive: bool = False) -> DataFrame:
    """``(id_a, id_b, jaccard)``: every document pair with exact J above the threshold."""
    groups, members, pairs = similar_document_groups(docs, threshold, k, inclusive)
    ma = members.select(F.col("gid").alias("a"), F.col("doc_id").alias("x"))
    mb = members.select(F.col("gid").alias("b"), F.col("doc_id").alias("y"))
    across = (pairs.join(ma, "a").join(mb, "b")
              .select(F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"), "jaccard"))
    nonempty = members.join(groups.where(F.col("n_set") > 0).select("gid"), "gid")
    inside = (nonempty.select("gid", F.col("doc_id").alias("x"))
              .join(nonempty.select("gid", F.col("doc_id").alias("y")), "gid")
              .where(F.col("x") < F.col("y"))
              .select(F.col("x").alias("id_a"), F.col("y").alias("id_b"), F.lit(1.0).alias("jaccard")))
    return across.unionByName(inside)


def prefix_bound(size: int, threshold: float) -> int:
    """Prefix length used for a set of ``size`` shingles (for tests and sizing)."""
    t = max(threshold - EPS, 0.0)
    return size - math.ceil(size * t) + 1
