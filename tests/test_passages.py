"""Shared passages against plain Python that compares every two documents."""

import os
import random

import numpy as np
import pytest
from neardup.operators.passages import shared_passages
from neardup.plans import clustering, duplicates
from tests import brute_force as ref


def _places(held: tuple, run: tuple):
    return next((i for i in range(len(held) - len(run) + 1) if held[i: i + len(run)] == run), None)


def _passages(docs: dict, least: int) -> set:
    """Longest runs that begin at each token, without those inside an earlier one."""
    found = set()
    texts = {d: tuple(ref.tokens(t) or ()) for d, t in docs.items()}
    starts = {}
    for d, tokens in texts.items():
        for i in range(len(tokens) - least + 1):
            starts.setdefault(tokens[i: i + least], set()).add((d, i))
    for d, tokens in texts.items():
        reached = 0
        for i in range(len(tokens) - least + 1):
            end = 0
            for other, j in starts[tokens[i: i + least]]:
                if other != d:
                    held, n = texts[other], least
                    while i + n < len(tokens) and j + n < len(held) and tokens[i + n] == held[j + n]:
                        n += 1
                    end = max(end, i + n)
            if end > reached:
                reached, run = end, tokens[i: end]
                places = {o: _places(texts[o], run) for o in {o for o, _ in starts[run[:least]]}}
                holders = sorted(o for o, p in places.items() if p is not None)
                other = next(o for o in holders if o != d)
                found.add((d, i, end - 1, other, places[other], len(holders)))
    return found


@pytest.mark.parametrize("seed,least", [(1, 2), (2, 3), (3, 4), (4, 7)])
def test_passages_of_random_texts(spark, seed, least):
    """Few different words, so that runs repeat, overlap and nest; some texts are copies, some are cut together from others."""
    rng = random.Random(seed)
    docs = {f"d{i:02}": " ".join(rng.choices("abcd", k=rng.randint(0, 40))) for i in range(25)}
    for i in range(25, 40):
        a, b = rng.choices(list(docs.values()), k=2)
        docs[f"d{i}"] = a if i % 5 == 0 else a[:rng.randint(0, len(a))] + "  \n" + b
    docs |= {"empty": "", "blank": " \t ", "lead": " " + docs["d01"], "none": None}
    found = shared_passages(spark.createDataFrame(list(docs.items()), "doc_id string, text string"), least).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _passages(docs, least)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_passages_of_the_corpus(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    docs = {r.doc_id: r.text for r in clustering.current_corpus(spark, folder).collect()}
    found = duplicates.shared_passages(spark, folder).collect()
    assert found and {tuple(r) for r in found} == _passages(docs, 50)
