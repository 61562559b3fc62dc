"""Reports on texts, clusters, merges and judgements against plain Python over the small and the odd tables."""

import collections
import itertools
import os

import pyarrow.parquet as pq
import pytest

from neardup.plans import clustering, duplicates, ingest, judgements
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r.doc_id: r for r in clustering.current_corpus(spark, tables).collect()}


@pytest.fixture(scope="module")
def corpus(docs):
    return {d: r.text for d, r in docs.items()}


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _table(tables, name):
    return pq.read_table(os.path.join(tables, f"{name}.parquet")).to_pylist()


def test_cluster_reports(spark, tables, corpus):
    clusters = ref.clusters(corpus)
    assert _rows(clustering.cluster_size_histogram(spark, tables)) == sorted(collections.Counter(map(len, clusters)).items())
    maximal = [c for c in clusters if not any(set(c) < set(other) for other in clusters)]
    assert sorted(tuple(r.members) for r in clustering.maximal_clusters(spark, tables).collect()) == maximal
    buckets = collections.defaultdict(list)
    for d in sorted(corpus):
        signature = ref.fast_signature(corpus[d])
        for i in range(20 if signature else 0):
            buckets[i, signature[5 * i:5 * i + 5]].append(d)
    found = clustering.buckets(spark, tables).collect()
    assert {(r.band_idx, tuple(r.band)): r.members for r in found} == buckets
    assert all(r.n_members == len(r.members) for r in found)


def test_duplicates_across_and_within_collections(spark, tables, docs, corpus):
    crossing = [(a, b, docs[a].collection, docs[b].collection, n / 100) for (a, b), n in ref.matches(corpus).items()
                if None not in (docs[a].collection, docs[b].collection) and docs[a].collection != docs[b].collection]
    assert _rows(duplicates.cross_collection_duplicates(spark, tables)) == sorted(crossing)
    groups = collections.Counter(r.group_id for r in duplicates.connected_duplicate_groups(spark, tables).collect())
    kept = duplicates.deduplicated_corpus(spark, tables).collect()
    assert {r.doc_id: tuple(r)[1:] for r in kept} == {d: (docs[d].collection, corpus[d], n - 1) for d, n in groups.items()}


def test_merged_files_replace_stored_texts(spark, tables, docs):
    merged = {d: (r.text, r.collection, "articles", r.ingested_at) for d, r in docs.items()}
    for r in ingest.packed_files(spark, tables).collect():
        merged[r.doc_id] = (r.text, docs[r.doc_id].collection if r.doc_id in docs else None, "incoming", r.modification_time)
    found = ingest.merge_incoming_files(spark, tables).collect()
    assert len(found) == len(merged)
    assert {r.doc_id: tuple(r)[1:] for r in found} == merged


def test_judges_and_judged_pairs(spark, tables, corpus):
    latest = {}
    for r in sorted(_table(tables, "pair_judgements"), key=lambda r: (r["judged_at"], r["judgement_id"])):
        if r["same_story"] is not None and r["doc_a"] != r["doc_b"]:
            latest[r["judge"], tuple(sorted((r["doc_a"], r["doc_b"])))] = r["same_story"]
    votes = collections.defaultdict(int)
    for (_, pair), same in latest.items():
        votes[pair] += 1 if same else -1
    expected = []
    for judge in sorted({j for j, _ in latest}):
        own = [(same, votes[pair]) for (j, pair), same in latest.items() if j == judge]
        scored = [same == (vote > 0) for same, vote in own if vote]
        expected.append((judge, len(own), len(scored), sum(scored), sum(scored) / len(scored) if scored else None))
    assert _rows(judgements.judge_agreement(spark, tables)) == expected
    decided = {p: v > 0 for p, v in votes.items() if v and p[0] in corpus and p[1] in corpus}
    similar = {p for p in decided if (ref.jaccard(corpus[p[0]], corpus[p[1]]) or 0) > 0.8}
    matches = ref.matches(corpus)
    for r in judgements.judged_pair_quality(spark, tables).collect():
        found = similar if r.method == "jaccard" else {p for p in decided if p in matches}
        same = {p for p, s in decided.items() if s}
        assert (r.n_pairs, r.tp, r.fp, r.fn) == (len(decided), len(found & same), len(found - same), len(same - found))
