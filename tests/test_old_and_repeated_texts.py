"""Similarity with repeats and copies of superseded texts, against plain Python."""

import collections
import itertools
import os

import pyarrow.parquet as pq
import pytest

from neardup.operators.jaccard import counted_shingle_sets, similar_set_pairs
from neardup.plans import clustering, duplicates, history
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return {r.doc_id: r.text for r in clustering.current_corpus(spark, tables).collect()}


def _weighted(a: collections.Counter, b: collections.Counter) -> float:
    return (a & b).total() / (a | b).total()


def test_pairs_with_repeats(spark, tables, corpus):
    counts = {d: collections.Counter(ref.shingles(t)) for d, t in corpus.items()}
    expected = {}
    for a, b in itertools.combinations(sorted(d for d in counts if counts[d]), 2):
        low, high = sorted((counts[a].total(), counts[b].total()))
        if low >= 0.9 * high and (similarity := _weighted(counts[a], counts[b])) >= 0.9:
            expected[a, b] = pytest.approx(similarity)
    found = duplicates.repeat_aware_duplicates(spark, tables).collect()
    assert found and len(found) == len(expected)
    assert {(r.id_a, r.id_b): r.estimate for r in found} == expected


def test_repeats_tell_texts_apart(spark):
    """Equal sets of shingles (of one word here), other numbers of occurrences."""
    docs = spark.createDataFrame([("a", "p p p q"), ("b", "p q"), ("c", ""), ("d", "  ")], "doc_id string, text string")
    found = similar_set_pairs(counted_shingle_sets(docs, k=1), 0.4).collect()
    assert [(r.a, r.b, r.jaccard) for r in found] == [("a", "b", 0.5)]


def test_copies_of_superseded_texts(spark, tables, corpus):
    old = collections.defaultdict(set)
    for r in pq.read_table(os.path.join(tables, "articles.parquet"), columns=["doc_id", "text"]).to_pylist():
        if r["text"] is not None and r["text"] != corpus.get(r["doc_id"]):
            old[r["doc_id"]].add(r["text"])

    def agreement(a, b):
        a, b = ref.fast_signature(a), ref.fast_signature(b)
        return sum(x == y for x, y in zip(a, b)) if a and b else 0

    expected = set()
    for x, texts in old.items():
        for y in corpus.keys() - {x}:
            before = max(agreement(t, corpus[y]) for t in texts)
            now = agreement(corpus[x], corpus[y]) if x in corpus else None
            if before > 80 and (now is None or before > now):
                expected.add((x, y, now is None, before / 100, None if now is None else now / 100))
    found = [tuple(r) for r in history.superseded_text_copies(spark, tables).collect()]
    assert found and len(found) == len(expected) and set(found) == expected
