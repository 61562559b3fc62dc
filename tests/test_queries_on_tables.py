"""Whole-table jobs against brute-force Python over the small and the odd tables."""

import itertools
import os

import pytest

from neardup.plans import clustering, duplicates, ingest
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return {r.doc_id: r.text for r in clustering.current_corpus(spark, tables).collect()}


def test_clusters_and_matches(spark, tables, corpus):
    expected = ref.clusters(corpus)
    assert sorted(tuple(r.members) for r in clustering.lsh_clusters(spark, tables).collect()) == expected
    assert sorted(tuple(r.members) for r in clustering.brute_force_clusters(spark, tables).collect()) == expected
    pairs = {(r.id_a, r.id_b): r.similarity for r in clustering.matching_pairs(spark, tables).collect()}
    assert pairs == {k: a / 100 for k, a in ref.matches(corpus).items()}


def test_candidates_cover_matches(spark, tables, corpus):
    cand = {(r.id_a, r.id_b): r.n_shared_bands for r in clustering.candidate_pairs(spark, tables).collect()}
    assert len(cand) == len(set(cand))
    assert set(ref.matches(corpus)) <= set(cand)
    sims = {(r.id_a, r.id_b): r.agreements for r in clustering.pair_similarity(spark, tables).collect()}
    assert sims.keys() == cand.keys()
    sigs = {d: ref.fast_signature(t) for d, t in corpus.items()}
    for (a, b), agree in sims.items():
        assert agree == sum(x == y for x, y in zip(sigs[a], sigs[b]))


def test_signatures_equal_python_tokenization(spark, tables, corpus):
    got = {r.doc_id: r.signature for r in clustering.signatures(spark, tables).collect()}
    assert {d: (tuple(s) if s is not None else None) for d, s in got.items()} == \
        {d: ref.fast_signature(t) for d, t in corpus.items()}


def test_components_cover_clusters(spark, tables, corpus):
    parent = {d: d for d in corpus}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in ref.matches(corpus):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for d in corpus:
        groups.setdefault(find(d), []).append(d)
    expected = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r.doc_id: (r.group_id, r.group_size) for r in duplicates.connected_duplicate_groups(spark, tables).collect()}
    assert got == expected


def test_packing_and_round_trip(spark, tables, data_dir):
    import pyarrow.parquet as pq
    listing = pq.read_table(os.path.join(tables, "incoming_files.parquet")).to_pylist()
    expected = {}
    for f in listing:
        rest = f["path"][len("/data/incoming/"):] if f["path"].startswith("/data/incoming/") else None
        if rest is None or "/" in rest or not rest.endswith(".txt"):
            continue
        try:
            expected[rest] = f["content"].decode("utf-8")
        except UnicodeDecodeError:
            continue
    got = {r.doc_id: r.text for r in ingest.pack_text_corpus(spark, tables).collect()}
    assert got == expected
    back = {r.doc_id: r.text for r in ingest.export_packed_corpus(spark, tables).collect()}
    assert back == {r.doc_id: r.text for r in clustering.current_corpus(spark, tables).collect()}


def _collections(spark, tables):
    return {r.doc_id: r.collection for r in clustering.current_corpus(spark, tables).collect()}


def test_nearest_neighbors(spark, tables, corpus):
    sigs = {d: ref.fast_signature(t) for d, t in corpus.items()}
    signed = sorted(d for d in corpus if sigs[d] is not None)
    expected = {}
    for d in signed:
        cands = []
        for e in signed:
            if e == d:
                continue
            s = sum(x == y for x, y in zip(sigs[d], sigs[e])) / 100
            if s >= 0.5:
                cands.append((-s, e))
        for rank, (neg, e) in enumerate(sorted(cands)[:5], start=1):
            expected[(d, e)] = (rank, -neg)
    got = {(r.doc_id, r.neighbor_id): (r.rank, r.similarity)
           for r in duplicates.document_nearest_neighbors(spark, tables).collect()}
    assert got == expected


def test_collection_reports(spark, tables, corpus):
    coll = _collections(spark, tables)
    pairs = ref.matches(corpus)
    matrix = {}
    for a, b in pairs:
        ca, cb = coll[a], coll[b]
        if ca is not None and cb is not None:
            key = (min(ca, cb), max(ca, cb))
            matrix[key] = matrix.get(key, 0) + 1
    got = {(r.collection_a, r.collection_b): r.n_pairs
           for r in duplicates.collection_pair_matrix(spark, tables).collect()}
    assert got == matrix
    partners = {d: set() for d in corpus}
    for a, b in pairs:
        partners[a].add(b)
        partners[b].add(a)
    rates = {}
    for d, c in coll.items():
        n, m, e = rates.get(c, (0, 0, 0))
        elsewhere = c is not None and any(coll[p] is not None and coll[p] != c for p in partners[d])
        rates[c] = (n + 1, m + bool(partners[d]), e + elsewhere)
    got = {r.collection: (r.n_docs, r.n_matched, r.n_matched_elsewhere)
           for r in duplicates.collection_duplicate_rates(spark, tables).collect()}
    assert got == rates
