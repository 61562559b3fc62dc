import itertools
import random

import pytest
from pyspark.sql import functions as F

from neardup import params
from neardup.operators import clusters as cl
from neardup.operators import jaccard as jc
from neardup.operators import lsh
from neardup.operators.components import component_labels
from neardup.operators.signatures import minhash_signatures, signature_groups
from neardup.plans.context import matching
from tests import brute_force as ref


def chain_corpus():
    """A, B, C overlap like a chain (A~B, B~C, not A~C); D matches nothing."""
    words = [f"w{i}" for i in range(120)]
    return {"A": " ".join(words[0:104]), "B": " ".join(words[8:112]),
            "C": " ".join(words[16:120]), "D": "z"}


def frame(spark, docs):
    return spark.createDataFrame(sorted(docs.items()), "doc_id string, text string")


def test_agreement_and_threshold(spark):
    base = list(range(100))
    rows = [(base, base[:80] + [-1] * 20), (base, base[:81] + [-1] * 19), ([1, 2], [2, 1])]
    df = spark.createDataFrame(rows, "a array<int>, b array<int>")
    got = [r[0] for r in df.select(lsh.agreement_count("a", "b")).collect()]
    assert got == [80, 81, 0]
    assert params.min_agreements(100, 0.8) == 81
    bad = spark.createDataFrame([([1, 2], [1])], "a array<int>, b array<int>")
    with pytest.raises(Exception):
        bad.select(lsh.agreement_count("a", "b")).collect()


@pytest.mark.parametrize("bands,rows,actual,last,approx", [
    (5, 20, 5, 20, 0.9227), (10, 10, 10, 10, 0.7943), (20, 5, 20, 5, 0.5493),
    (30, 3, 34, 1, 0.3218), (100, 1, 100, 1, 0.0100)])
def test_band_layout(bands, rows, actual, last, approx):
    lay = params.band_layout(100, bands)
    assert (lay.rows_per_band, lay.actual_bands, lay.last_band_length) == (rows, actual, last)
    assert round(lay.approx_threshold, 4) == approx


def test_band_layout_rejects_bad_counts():
    for b in (0, 101):
        with pytest.raises(ValueError):
            params.band_layout(100, b)
    assert params.lossless_bands(100, 0.8) == 20


def test_bands_concatenate_to_signature(spark):
    df = frame(spark, chain_corpus())
    sigs = minhash_signatures(df)
    rows = lsh.lsh_bands(sigs, 100, 30).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, {})[r.band_idx] = r.band
    full = {r.doc_id: r.signature for r in sigs.collect()}
    for d, bands in by_doc.items():
        assert len(bands) == 34
        assert sum((bands[i] for i in range(34)), []) == full[d]


def test_chain_gives_overlapping_clusters(spark):
    docs = chain_corpus()
    m = matching(frame(spark, docs), bands=params.BANDS)
    got = sorted(tuple(r.members) for r in cl.cluster_set(m.groups, m.matches).members().collect())
    assert got == [("A", "B"), ("A", "B", "C"), ("B", "C"), ("D",)]
    assert got == ref.clusters(docs)
    exhaustive = matching(frame(spark, docs))
    assert sorted(tuple(r.members) for r in cl.distinct_clusters(exhaustive.groups, exhaustive.matches)
                  .collect()) == got


def test_copies_and_blank_documents(spark):
    # Many copies of one text, blank documents and near copies; made up for the test.
    base = " ".join(f"t{i}" for i in range(60))
    docs = {f"c{i:02d}": base for i in range(12)}
    docs.update({"near": base + " extra", "blank1": "  \n", "blank2": "\t", "empty": "", "short": "a b"})
    m = matching(frame(spark, docs))
    got = sorted(tuple(r.members) for r in cl.distinct_clusters(m.groups, m.matches).collect())
    assert got == ref.clusters(docs)
    pairs = {(r.id_a, r.id_b): r.agreements for r in m.document_matches().collect()}
    assert pairs == ref.matches(docs)
    nb = {r.doc_id: r.members for r in cl.document_neighborhoods(m.groups, m.matches).collect()}
    for d in docs:
        assert d in nb[d]
        for e in nb[d]:
            assert d in nb[e]


def test_random_corpus_lsh_equals_brute_force(spark):
    rng = random.Random(11)
    vocab = [f"v{i}" for i in range(40)]
    base = [[rng.choice(vocab) for _ in range(rng.randint(3, 60))] for _ in range(8)]
    docs = {}
    for i in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocab)
        docs[f"d{i:02d}"] = " ".join(words)
    m = matching(frame(spark, docs), bands=20)
    assert sorted(tuple(r.members) for r in cl.distinct_clusters(m.groups, m.matches).collect()) == \
        ref.clusters(docs)
    cs = cl.cluster_set(m.groups, m.matches)
    clusters = [set(c) for c in ref.clusters(docs)]
    nested = {(tuple(r.inner), tuple(r.outer)) for r in cl.nested_clusters(cs).collect()}
    expect = {(tuple(sorted(a)), tuple(sorted(b))) for a in clusters for b in clusters if a < b}
    assert nested == expect
    over = {(tuple(r.cluster_a), tuple(r.cluster_b), r.n_shared) for r in cl.overlapping_clusters(cs, m.groups).collect()}
    expect_over = set()
    for a, b in itertools.combinations(clusters, 2):
        if a & b and not a <= b and not b <= a:
            x, y = sorted([sorted(a), sorted(b)])
            expect_over.add((tuple(x), tuple(y), len(a & b)))
    assert over == expect_over


def test_connected_components(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("d", "a"), ("m", "n"), ("n", "o"), ("o", "p")]
    df = spark.createDataFrame(edges, "a string, b string")
    labels = {r.node: r.label for r in component_labels(df).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x",
                      "m": "m", "n": "m", "o": "m", "p": "m"}
    chain = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150)], "a string, b string")
    assert {r.label for r in component_labels(chain).collect()} == {"n000"}


def test_jaccard_pairs_and_self_join(spark):
    sets = spark.createDataFrame([("p", ["x", "x", "y"]), ("q", ["y", "z"]), ("e", []), ("f", [])],
                                 "doc_id string, sset array<string>")
    pairs = spark.createDataFrame([("p", "q"), ("e", "p"), ("e", "f")], "id_a string, id_b string")
    got = {(r.id_a, r.id_b): r.jaccard for r in jc.pair_jaccard(
        pairs, sets.select("doc_id", F.array_distinct("sset").alias("sset"))).collect()}
    assert got == {("p", "q"): pytest.approx(1 / 3), ("e", "p"): 0.0, ("e", "f"): None}

    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(30)]
    texts = {}
    for i in range(50):
        w = [rng.choice(vocab) for _ in range(rng.randint(0, 30))]
        texts[f"t{i:02d}"] = " ".join(w)
    texts["copy1"] = texts["copy2"] = texts["t01"]
    texts["blank"] = "   "
    df = frame(spark, texts)
    for thr, inclusive in ((0.8, False), (0.5, False), (0.9, True)):
        got = {(r.id_a, r.id_b): r.jaccard for r in jc.similar_document_pairs(df, thr, 2, inclusive).collect()}
        expect = {}
        for a, b in itertools.combinations(sorted(texts), 2):
            j = ref.jaccard(texts[a], texts[b], 2)
            if j is not None and (j >= thr if inclusive else j > thr):
                expect[(a, b)] = j
        assert got.keys() == expect.keys()
        for key, j in expect.items():
            assert got[key] == pytest.approx(j)


def test_signature_groups_are_exact(spark):
    docs = {"a": "one two three four five", "b": "one two three four five", "c": "   ", "d": "other text here"}
    g = signature_groups(minhash_signatures(frame(spark, docs)))
    members = {r.doc_id: r.gid for r in g.members.collect()}
    assert members == {"a": "a", "b": "a", "d": "d"}
    assert [r.doc_id for r in g.unsigned.collect()] == ["c"]
