"""Similar and contained sets against plain Python, with most items known as frequent or none, and where items travel."""

import random

import pytest

from neardup.operators import jaccard as jc


@pytest.fixture(scope="module")
def held():
    """Families of sets that differ in a few items, cut-down copies of some, and three items that most sets hold."""
    rng = random.Random(4)
    sets = []
    for _ in range(12):
        base = rng.sample(range(100, 5000), 30)
        sets += [set(base) - set(rng.sample(base, cut)) | set(rng.sample([1, 2, 3], 2)) for cut in (0, 1, 2, 4, 18)]
    return {f"s{i:02}": s for i, s in enumerate(sets)}


@pytest.fixture(params=[(20_000, 100_000), (7, 2)], ids=["all counted", "few counted"])
def sets(request, spark, held, monkeypatch):
    monkeypatch.setattr(jc, "COUNTED_SETS", request.param[0])
    monkeypatch.setattr(jc, "FREQUENT_ITEMS", request.param[1])
    return spark.createDataFrame([(i, sorted(s)) for i, s in held.items()] + [("empty", [])], "id string, sset array<long>")


@pytest.mark.parametrize("threshold, inclusive", [(0.8, False), (0.9, True)])
def test_similar_pairs(sets, held, threshold, inclusive):
    similar = {(a, b): len(x & y) / len(x | y) for a, x in held.items() for b, y in held.items() if a < b}
    expected = {pair: j for pair, j in similar.items() if j > threshold or inclusive and j == threshold}
    assert expected and {(r.a, r.b): r.jaccard for r in jc.similar_set_pairs(sets, threshold, inclusive).collect()} == expected


def test_items_are_ordered_and_counted_without_a_shuffle(spark, sets):
    docs = spark.createDataFrame([("a", "x y x y x y"), ("b", "x y")], "doc_id string, text string")
    for built in (jc.leading_items(sets, 0.8), jc.counted_shingle_sets(docs)):
        plan = built._jdf.queryExecution().executedPlan().toString()
        streamed = plan.split("BroadcastExchange")[0]
        assert streamed.count("Exchange") == 1 and streamed.index("Generate") < streamed.index("Exchange")
