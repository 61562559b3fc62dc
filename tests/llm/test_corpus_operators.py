"""Operators on whole tables, against brute force on small rows."""

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from neardup.llm import near_duplicates, packing, sharding, vector_search


def _texts():
    r = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for family in range(12):
        base = r.choices(words, k=r.choice([2, 30, 80, 200]))
        for _ in range(r.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(r.choice([0, 0, 1, 3])):
                copy[r.randrange(len(copy))] = r.choice(words)
            rows.append(" ".join(copy))
    return [*rows, rows[0].upper(), None, "", "  \n", "one"]


def test_components_equal_brute_force(spark):
    texts = _texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i: i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", F.lit("extra"))
    found = {r.id: r for r in near_duplicates.components(docs).collect()}
    assert [found[i].component_id for i in range(len(texts))] == component
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.components(docs.where("false")).count() == 0


def test_sketches_rule_out_no_similar_sets():
    r = np.random.default_rng(8)
    for size in (3, 40, 300, 5000):
        base = r.integers(-2**31, 2**31, size, dtype=np.int64).astype(np.int32)
        copies = [base]
        for changed in range(60):  # each copy has at least 85% of all shingles in common with the first
            copy = base.copy()
            places = r.choice(size, int(size * 0.08 * changed / 60), replace=False)
            copy[places] = r.integers(-2**31, 2**31, len(places))
            copies.append(copy)
        others = [r.integers(-2**31, 2**31, size, dtype=np.int64).astype(np.int32) for _ in range(20)]
        column = near_duplicates.set_sketches(pa.array([*copies, *others], pa.list_(pa.int32())))
        sketches = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
        allowed = near_duplicates.sketches_allow(sketches[0], sketches, size, np.full(len(column), size))
        assert allowed[:61].all() and not allowed[61:].any()


def test_crowd_of_near_copies_is_linked_as_by_brute_force(spark):
    r = random.Random(9)
    words = [f"w{i}" for i in range(5000)]
    base, texts = r.choices(words, k=120), []
    for _ in range(250):
        copy = list(base)
        for place in r.sample(range(120), r.choice([1, 2, 3, 4, 5])):
            copy[place] = r.choice(words)
        texts.append(copy)
    sets = [{tuple(t[i: i + 3]) for i in range(118)} for t in texts]
    component = list(range(250))
    for a, b in itertools.combinations(range(250), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.id: row.component_id for row in near_duplicates.components(docs).collect()}
    assert [found[i] for i in range(250)] == component


def test_large_crowd_is_linked_as_by_brute_force(spark):
    r = random.Random(12)
    base, changes = [f"w{i}" for i in range(600)], []
    for i in range(4000):  # 80% similar, but each second text is 85% similar to the one before
        kept = r.sample(sorted(changes[-1].items()), 3) if i % 2 else []
        free = [p for p in range(2, 598, 3) if not i % 2 or p not in changes[-1]]
        changes.append(dict(kept) | {p: f"n{i}" for p in r.sample(free, 11 - len(kept))})
    texts = [[c.get(p, w) for p, w in enumerate(base)] for c in changes]
    sets = [{tuple(t[i: i + 3]) for i in range(598)} for t in texts]
    number = {}
    for one, two in zip(sets[::2], sets[1::2]):  # only shingles that two texts share count
        for shingle in one & two:
            number.setdefault(shingle, len(number))
    for i in range(598):
        number.setdefault(tuple(base[i: i + 3]), len(number))
    shared = np.zeros((4000, 4000), dtype=np.float32)
    for start in range(0, len(number), 4000):
        has = np.zeros((4000, 4000), dtype=np.float32)
        for row, shingles in enumerate(sets):
            has[row, [number[s] - start for s in shingles if start <= number.get(s, -1) < start + 4000]] = 1
        shared += has @ has.T
    size = np.array([len(s) for s in sets])
    links = np.argwhere(np.triu(100 * shared >= 85 * (size[:, None] + size - shared), 1))
    component = np.arange(4000)
    for a, b in links:
        component[component == max(component[a], component[b])] = min(component[a], component[b])
    assert len(links) >= 2000 and len(set(component)) > 1000
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {row.id: row.component_id for row in near_duplicates.components(docs).collect()}
    assert [found[i] for i in range(4000)] == component.tolist()


def test_training_corpus_keeps_one_of_documents_that_are_80_percent_similar(spark):
    words = [f"w{i}" for i in range(204)]  # 200 shingles of 5 words
    near, far = list(words), list(words)
    for place in (20, 60, 100, 140):  # 180 of 220 shingles shared: 0.82
        near[place] = "new"
    for place in (20, 50, 80, 110, 140):  # 175 of 225 shared: 0.78
        far[place] = "other"
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate([words, near, far])], "doc_id long, text string")
    assert sorted(row.doc_id for row in near_duplicates.keep_first(spark, docs, "").collect()) == [0, 2]


def test_packed_pieces_fill_sequences_without_gaps(spark):
    texts = _texts() + ["long text " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(docs, ranks, length=256, keep_ids=True).toPandas()
    assert set(pieces.doc_id) == set(range(len(texts)))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    for _, document in pieces.sort_values("piece").groupby("doc_id"):
        assert document.start.tolist() == [0, *np.cumsum(document.length)[:-1]]
        assert all(n == 256 for n in document.length[1:])
        assert [len(i) for i in document.ids] == document.length.tolist() and document.ids.iloc[-1][-1] == packing.END_ID
    # No packing needs fewer than the tokens fill, nor than there are pieces of over half a sequence.
    least = max(pieces.length.sum() / 256, (pieces.length > 128).sum())
    assert pieces.sequence_id.nunique() <= least * 11 / 9 + 1


def test_sweeps_place_every_piece_once():
    counts = np.random.default_rng(1).integers(0, 50, 65)
    counts[0] = 0
    used = {}
    placements = packing.sweeps(counts, 64)
    for size in range(1, 65):
        own = [p for p in placements if p[0] == size]
        for rank in range(counts[size]):
            _, first, sequence, offset, each = max((p for p in own if p[1] <= rank), key=lambda p: p[1])
            nth, place = divmod(rank - first, each)
            span = range(offset + place * size, offset + (place + 1) * size)
            assert span[-1] < 64 and used.setdefault(sequence + nth, set()).isdisjoint(span)
            used[sequence + nth].update(span)


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    x = np.random.default_rng(2).normal(size=(1500, 32)).astype(np.float32)
    x[700:720] = x[50]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2050, [0.0] * 32), (2100, [float("nan")] * 32)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 50 == 0).toPandas()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(1500), -np.round(score, 12)))[:5]
        hits += len(set(best) & set(found[found.query_id == q].vec_id))
    assert len(found) == 150 and hits / 150 >= 0.9
    assert found[found.query_id == 50].sort_values("rank").vec_id.tolist() == [700, 701, 702, 703, 704]
    assert vector_search.nearest(vectors.where("false"), F.lit(True)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    r = random.Random(5)
    rows = [(i, "x" * r.randrange(200)) for i in range(3000)] + [(5000, None), (5001, "é")]
    found = sharding.shard(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    assert sharding.shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_with_repeated_or_missing_ids_lose_all_but_one_row(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    docs = spark.createDataFrame([(None, one), (7, one), (7, one), (3, one), (None, two), (None, two), (9, None)], "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_first(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, one), (None, two), (9, None)], key=str)
