"""Learned scores of document pairs: which pairs have one, how often they are right, and what they depend on."""

import os

import pytest
from pyspark.sql import functions as F

from neardup.operators.storymodel import EVIDENCE, story_probabilities
from neardup.plans import clustering, judgements


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_scores_match_the_judges_as_well_as_the_best_threshold(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    rows = judgements.learned_story_pairs(spark, folder).collect()
    judged = {(r.id_a, r.id_b): r.consensus for r in judgements.judged_pairs(spark, folder).collect()}
    candidates = {(r.id_a, r.id_b) for r in clustering.candidate_pairs(spark, folder).collect()}
    assert {(r.id_a, r.id_b): r.consensus for r in rows} == dict.fromkeys(candidates) | judged
    assert len(rows) == len(candidates | set(judged)) and all(0 <= r.score <= 1 for r in rows)
    right = sum((r.score > 0.5) == r.consensus for r in rows if r.consensus is not None)
    best = max(len(judged) - r.fp - r.fn for r in judgements.fit_match_threshold(spark, folder).collect())
    if len(judged) >= 200:
        assert right >= best - 0.03 * len(judged)


def _pairs(spark, verdicts):
    """Made-up pairs whose evidence grows with their number."""
    rows = [(f"a{i}", f"b{i}", v, *[i / len(verdicts)] * len(EVIDENCE)) for i, v in enumerate(verdicts)]
    return spark.createDataFrame(rows, "id_a string, id_b string, consensus boolean, " + ", ".join(f"{c} double" for c in EVIDENCE))


def test_a_verdict_has_no_say_in_its_own_score(spark):
    pairs = _pairs(spark, [i >= 30 if i % 4 else None for i in range(60)])
    turned = pairs.withColumn("consensus", F.when(F.col("id_a") == "a33", ~F.col("consensus")).otherwise(F.col("consensus")))
    before, after = ({r.id_a: r.score for r in story_probabilities(p).collect()} for p in (pairs, turned))
    assert before["a33"] == pytest.approx(after["a33"], abs=1e-9) and before["a32"] != after["a32"]
    assert before["a4"] < 0.5 < before["a56"]


@pytest.mark.parametrize("verdicts, score", [([None, None], 0.5), ([True] * 9 + [None], 1.0), ([False] * 9 + [None], 0.0)])
def test_without_both_verdicts(spark, verdicts, score):
    scores = {r.id_a: r.score for r in story_probabilities(_pairs(spark, verdicts)).collect()}
    assert scores[f"a{len(verdicts) - 1}"] == score and None not in scores.values()
