"""Cohesion of duplicate groups and overlaps of vocabularies, against plain Python."""

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from neardup.operators.cohesion import group_cohesion
from neardup.operators.signatures import SignatureGroups
from neardup.operators.summaries import vocabulary_overlap, vocabulary_summaries
from neardup.plans import clustering, duplicates, reviews
from tests import brute_force as ref


def _shapes(groups, matches):
    """Expected rows from ``group -> documents`` and a set of matching pairs."""
    found = {}
    for group, docs in groups.items():
        if len(docs) > 1:
            n = collections.Counter(sum(p in matches for p in itertools.combinations(three, 2)) for three in itertools.combinations(docs, 3))
            share = 3 * n[3] / (3 * n[3] + n[2]) if n[3] + n[2] else None
            found[group] = (len(docs), sum(p in matches for p in itertools.combinations(docs, 2)), n[3], n[2], share)
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_cohesion_of_duplicate_groups(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    groups = collections.defaultdict(list)
    for r in duplicates.connected_duplicate_groups(spark, folder).orderBy("doc_id").collect():
        groups[r.group_id].append(r.doc_id)
    matches = set(ref.matches({r.doc_id: r.text for r in clustering.current_corpus(spark, folder).collect()}))
    found = reviews.duplicate_group_cohesion(spark, folder).collect()
    assert found and {r.group_id: tuple(r)[1:] for r in found} == _shapes(groups, matches)
    assert sum(r.n_matches for r in found) == len(matches)


def test_cohesion_counts_copies_by_their_number(spark):
    """A triangle with a tail, a pair and a lone document; some of them stand for several copies."""
    sizes = {"a": 3, "b": 1, "c": 2, "d": 4, "e": 2, "f": 1}
    links = [("a", "b"), ("b", "c"), ("a", "c"), ("c", "d")]
    docs = {g: [f"{g}{i}" for i in range(n)] for g, n in sizes.items()}
    near = {frozenset(p) for p in links} | {frozenset(g) for g in sizes}
    every = sorted(d for ds in docs.values() for d in ds)
    matches = {p for p in itertools.combinations(every, 2) if frozenset(p[0][0] + p[1][0]) in near}
    groups = SignatureGroups(spark.createDataFrame([(g, n) for g, n in sizes.items()], "gid string, n_docs long"), None, None, 100)
    found = group_cohesion(groups, spark.createDataFrame(links, "a string, b string")).collect()
    expected = _shapes({"a": [d for d in every if d[0] in "abcd"], "e": docs["e"], "f": docs["f"]}, matches)
    assert {r.group_id: tuple(r)[1:] for r in found} == expected


def test_stored_summaries_answer_for_chosen_days(spark, tmp_path):
    docs = spark.sql("""select * from values ('p', ' one two', timestamp'2026-01-01 23:59:00'), ('p', 'three', timestamp'2026-01-02 00:00:00'),
        ('q', ' two three three', timestamp'2026-01-01 01:00:00'), ('r', '  ', timestamp'2026-01-01 01:00:00'),
        (null, 'one', timestamp'2026-01-01 01:00:00') as t(collection, text, ingested_at)""")
    vocabulary_summaries(docs).write.parquet(str(tmp_path / "summaries"))
    stored = spark.read.parquet(str(tmp_path / "summaries"))
    assert sorted(tuple(r) for r in vocabulary_overlap(stored).collect()) == [("p", "q", 4, 3, 3), ("p", "r", 4, 0, 0), ("q", "r", 3, 0, 0)]
    first_day = vocabulary_overlap(stored.where(F.col("day") == "2026-01-01")).where("collection_b = 'q'").collect()
    assert [tuple(r) for r in first_day] == [("p", "q", 3, 3, 2)]
