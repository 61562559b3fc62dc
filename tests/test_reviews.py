"""Duplicate groups for review and the audit of incoming files, against plain Python."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from neardup.plans import clustering, duplicates, ingest, jobs, reviews
from tests import brute_force as ref


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def corpus(spark, tables):
    return {r.doc_id: r for r in clustering.current_corpus(spark, tables).collect()}


@pytest.fixture(scope="module")
def groups(spark, tables):
    found = collections.defaultdict(list)
    for r in duplicates.connected_duplicate_groups(spark, tables).collect():
        found[r.group_id].append(r.doc_id)
    return {g: sorted(ids) for g, ids in found.items() if len(ids) > 1}


def test_representatives_show_the_spread_of_their_group(spark, tables, corpus, groups):
    expected = {}
    for ids in groups.values():
        spread = collections.Counter(corpus[i].collection for i in ids)
        entries = sorted(spread.items(), key=lambda e: (e[0] is None, e[0] or ""))
        expected[ids[0]] = (corpus[ids[0]].text, len(ids), len(set(spread) - {None}), entries)
    found = reviews.cluster_representatives(spark, tables).collect()
    assert {r.doc_id: (r.text, r.group_size, r.n_collections, [tuple(e) for e in r.spread]) for r in found} == expected


def test_origins_are_published_first(spark, tables, corpus, groups):
    expected = {}
    for g, ids in groups.items():
        origin = min(((corpus[i].published_at, i) for i in ids if corpus[i].published_at), default=(None, None))
        for i in ids:
            at = corpus[i].published_at
            hours = (at - origin[0]).total_seconds() / 3600 if at else None
            expected[i] = (g, corpus[i].collection, origin[1], corpus[origin[1]].collection if origin[1] else None,
                           pytest.approx(hours) if at else None)
    found = reviews.story_origins(spark, tables).collect()
    assert len(found) == len(expected)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected


def test_centers_take_their_matches_in_order(spark, tables, corpus):
    near = collections.defaultdict(dict)
    for (a, b), agreements in ref.matches({i: r.text for i, r in corpus.items()}).items():
        near[a][b] = near[b][a] = agreements / 100
    center = {}
    for i in sorted(corpus, key=lambda i: (-len(near[i]), i)):
        if i not in center:
            center[i] = (i, 1.0)
            for other, similarity in near[i].items():
                center.setdefault(other, (i, similarity))
    sizes = collections.Counter(c for c, _ in center.values())
    found = reviews.disjoint_center_clusters(spark, tables).collect()
    assert len(found) == len(corpus)
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (c, s, sizes[c]) for i, (c, s) in center.items()}


def test_every_incoming_file_is_accounted_for(spark, tables, corpus):
    best = {}
    for r in ingest.match_incoming_files(spark, tables).collect():
        best[r.file_id] = min(best.get(r.file_id, (0, "")), (-r.similarity, r.doc_id))
    expected = {}
    for f in pq.read_table(os.path.join(tables, "incoming_files.parquet")).to_pylist():
        folder, name = os.path.split(f["path"])
        outcome = "skipped"
        if folder == ingest.INCOMING_DIR and name.endswith(".txt"):
            try:
                text = f["content"].decode()
                outcome = "new" if name not in corpus else "unchanged" if corpus[name].text == text else "replaced"
            except UnicodeDecodeError:
                outcome = "undecodable"
        packed = outcome in ("new", "unchanged", "replaced")
        expected[f["path"]] = (outcome, best[name][1] if packed and name in best else None)
    assert {r.path: (r.outcome, r.duplicate_of) for r in ingest.incoming_file_audit(spark, tables).collect()} == expected


def test_changes_bring_stored_clusters_up_to_date(spark, tables):
    stored = clustering.lsh_clusters(spark, tables).persist()
    changes = ingest.cluster_changes_after_ingest(spark, tables).persist()
    old = {tuple(r.members) for r in stored.collect()}
    new = {tuple(r.members) for r in ingest.ingest_and_cluster(spark, tables).collect()}
    assert {(tuple(r.members), r.change, r.n_members) for r in changes.collect()} == \
        {(m, "removed", len(m)) for m in old - new} | {(m, "added", len(m)) for m in new - old}
    assert sorted(tuple(r.members) for r in ingest.with_changes(stored, changes).collect()) == sorted(new)


def test_audit_job_counts_files_by_outcome(spark, tmp_path):
    folder, log = tmp_path / "incoming", str(tmp_path / "articles")
    folder.mkdir()
    text = "a storm closed the harbour for two days"
    for name, content in {"new.txt": b"nothing like it", "same.txt": text.encode(), "bad.txt": b"\xa3", "copy.txt": text.encode()}.items():
        (folder / name).write_bytes(content)
    spark.sql(f"SELECT 'same.txt' doc_id, 'wire' collection, '{text}' text, timestamp'2026-01-01' published_at, "
              "timestamp'2026-01-02' ingested_at").write.parquet(log)
    counts = jobs.audit_job(spark, str(folder), log, str(tmp_path / "audit"))
    assert counts == {"new": 2, "unchanged": 1, "undecodable": 1}
    matched = spark.read.parquet(str(tmp_path / "audit")).where("duplicate_of IS NOT NULL").collect()
    assert [(r.path.rsplit("/", 1)[1], r.duplicate_of) for r in matched] == [("copy.txt", "same.txt")]
