"""Match-quality reports, excerpts and the monthly history against every pair compared in plain Python."""

import datetime
import itertools
import os

import pyarrow.parquet as pq
import pytest

from neardup.plans import clustering, duplicates, history, ingest
from neardup.sources import files
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return {r.doc_id: r.text for r in clustering.current_corpus(spark, tables).collect()}


@pytest.fixture(scope="module")
def pairs(corpus):
    """Agreements and exact similarity of every pair of documents with tokens."""
    signed = {d: ref.fast_signature(t) for d, t in sorted(corpus.items())}
    sets = {d: frozenset(ref.shingles(t)) for d, t in corpus.items()}
    return {(a, b): (signed[a], signed[b], len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in itertools.combinations([d for d in signed if signed[d]], 2)}


def _agreements(a, b):
    return sum(x == y for x, y in zip(a, b))


def _share_band(a, b, bands):
    rows = 100 // bands
    return any(a[i:i + rows] == b[i:i + rows] for i in range(0, rows * bands, rows))


def test_matches_confirmed_exactly(spark, tables, pairs):
    agree = {p: (_agreements(a, b), j) for p, (a, b, j) in pairs.items()}
    matches = [j for n, j in agree.values() if n > 80]
    confirmed = sum(j > 0.8 for j in matches)
    expected = (len(matches), confirmed, sum(n == 80 for n, _ in agree.values()), confirmed / len(matches))
    assert tuple(duplicates.lsh_exact_agreement(spark, tables).first()) == expected


def test_recall_of_band_counts(spark, tables, pairs):
    true = {p for p, (_, _, j) in pairs.items() if j > 0.8}
    expected = []
    for bands in (5, 10, 20):
        found = {p for p, (a, b, _) in pairs.items() if _share_band(a, b, bands) and _agreements(a, b) > 80}
        both = len(found & true)
        expected.append((bands, len(found), len(true), both, both / len(found), both / len(true)))
    assert sorted(map(tuple, duplicates.lsh_recall_vs_exact(spark, tables).collect())) == expected


def test_excerpts_name_their_best_source(spark, tables, corpus):
    sets = {d: frozenset(ref.shingles(t)) for d, t in corpus.items()}
    expected = {}
    for x, y in itertools.permutations(sorted(sets), 2):
        a, b = sets[x], sets[y]
        if a and len(b) > len(a):
            held, similar = len(a & b) / len(a), len(a & b) / len(a | b)
            if held > 0.8 >= similar:
                expected[x] = min(expected.get(x, (0, 0, "")), (-held, -similar, y))
    found = duplicates.excerpt_sources(spark, tables).collect()
    assert {r.doc_id: (-r.containment, -r.jaccard, r.source_id) for r in found} == expected
    assert len(found) == len(expected)


def test_history_rebuilds_each_month(spark, tables):
    log = pq.read_table(os.path.join(tables, "articles.parquet")).to_pylist()
    months = {r["ingested_at"].date().replace(day=1) for r in log}
    expected = {}
    for month in months:
        end = (month + datetime.timedelta(days=32)).replace(day=1)
        newest = {}
        for r in log:
            if r["ingested_at"].date() < end:
                key = (r["ingested_at"], r["text"] is None, (r["text"] or "").encode())
                newest[r["doc_id"]] = max(newest.get(r["doc_id"], key), key)
        docs = {d: text.decode() for d, (_, removed, text) in newest.items() if not removed}
        group = {d: {d} for d in docs}
        matches = ref.matches(docs)
        for a, b in matches:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for d in group[b]:
                    group[d] = group[a]
        n, n_groups = len(docs), len({id(g) for g in group.values()})
        expected[month] = (n, len(set(itertools.chain(*matches))), n_groups, (n - n_groups) / n if n else None)
    assert {r.month: tuple(r)[1:] for r in history.duplication_history(spark, tables).collect()} == expected


def test_packed_directory_is_clustered_alone(spark, tables):
    docs = {r.doc_id: r.text for r in ingest.pack_text_corpus(spark, tables).collect()}
    rows = ingest.packed_directory_clusters(spark, tables).collect()
    assert sorted(tuple(r.members) for r in rows) == ref.clusters(docs)
    for r in rows:
        similar = [(ref.jaccard(docs[a], docs[b]) or 0) > 0.8 for a, b in itertools.combinations(r.members, 2)]
        assert (r.valid, r.valid_any, r.valid_all) == (
            any(ref.shingles(docs[d]) for d in r.members), not similar or any(similar), all(similar))


def test_empty_corpus_is_packed(spark, tmp_path):
    path = str(tmp_path / "packed")
    files.write_packed(spark.createDataFrame([], files.CORPUS_SCHEMA), path)
    assert files.read_packed(spark, path).collect() == []
