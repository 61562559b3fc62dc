"""Joining levels of documents, against components found anew for each level."""

import itertools
import os
import random

import pytest

from neardup.operators.hierarchy import joining_levels
from neardup.plans import clustering, duplicates
from tests import brute_force as ref


def _groups(ids, links):
    """``id -> least id`` of its component."""
    least = {i: i for i in ids}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {i: root(i) for i in ids}


def _joins(ids, levels, least, most):
    """``id -> (joined_id, level)`` from the level of each linked pair."""
    found = {}
    for level in range(most, least - 1, -1):
        for i, first in _groups(ids, [p for p, agreed in levels.items() if agreed >= level]).items():
            if first != i:
                found.setdefault(i, (first, level))
    return found


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hierarchy_equals_clustering_at_each_level(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    docs = {r.doc_id: r.text for r in clustering.current_corpus(spark, folder).collect()}
    rows = duplicates.duplicate_hierarchy(spark, folder).collect()
    found = {r.doc_id: (r.joined_id, r.level) for r in rows}
    assert len(found) == len(rows) and found == _joins(docs, ref.matches(docs, threshold=0.499), 50, 100)
    groups = {r.doc_id: r.group_id for r in duplicates.connected_duplicate_groups(spark, folder).collect()}
    assert groups == _groups(docs, [(d, j) for d, (j, level) in found.items() if level >= 81])


@pytest.mark.parametrize("least, most", [(0, 0), (3, 9)])
def test_joining_levels_of_random_links(spark, least, most):
    draw = random.Random(7)
    ids = [f"n{i:02}" for i in range(40)]
    levels = {p: draw.randint(least, most) for p in draw.sample(list(itertools.combinations(ids, 2)), 45)}
    links = spark.createDataFrame([(b, a, n) for (a, b), n in levels.items()], "a string, b string, level int")
    found = {r.id: (r.joined_id, r.level) for r in joining_levels(links, least, most).collect()}
    assert found == _joins(ids, levels, least, most)
    assert joining_levels(links.limit(0), least, most).isEmpty()
