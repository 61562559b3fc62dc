"""Steps that would sign, cut or move whole texts again are done once."""

import pyarrow as pa

from neardup.functions import minhash
from neardup.operators.jaccard import text_groups, text_groups_in_place
from neardup.plans.ingest import match_files, nearest_stored


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_files_are_matched_by_stored_signatures(spark):
    stored = spark.createDataFrame([("a", "one two three four five six"), ("b", "other words altogether in this text")], "doc_id string, text string")
    files = spark.createDataFrame([("c", "one  two three four five six"), ("b", "other words altogether in this text")], "doc_id string, text string")
    found = match_files(files, stored)
    assert "signature(" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("c", "a", 1.0)]


def test_equal_texts_are_grouped_in_one_pass(spark):
    rows = [("b", "x  y"), ("a", "x y "), ("c", "x z"), ("e", None), ("d", " \t"), ("f", "")]
    groups, members = text_groups(spark.createDataFrame(rows, "doc_id string, text string"))
    assert "Join" not in plan(groups)
    assert {tuple(r) for r in groups.collect()} == {("a", "x y", 2), ("c", "x z", 1), ("d", None, 2), ("f", "", 1)}
    assert {tuple(r) for r in members.collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), ("e", "d"), ("f", "f")}


def test_texts_stay_in_place_when_grouped(spark):
    rows = [("b", "x  y"), ("a", "x y "), ("c", "x z"), ("e", None), ("d", " \t"), ("f", "")]
    groups, members = text_groups_in_place(spark.createDataFrame(rows, "doc_id string, text string"))
    assert "first(norm" not in plan(groups)
    assert {tuple(r) for r in groups.collect()} == {("a", "x y", 2), ("c", "x z", 1), ("d", None, 2), ("f", "", 1)}
    assert {tuple(r) for r in members.collect()} == {("a", "a"), ("b", "a"), ("c", "c"), ("d", "d"), ("e", "d"), ("f", "f")}


def test_nearest_document_is_found_without_listing_copies(spark):
    copied, near = "one two three four five six seven", " ".join(f"word{i}" for i in range(200))
    stored = [("a", copied), ("b", copied), ("c", copied), ("k", near + " and eight more words at the end here"), ("m", near), ("n", near)]
    files = [("a", copied), ("c", copied), ("m", near), ("x", copied), ("y", near), ("z", "nothing like the others at all")]
    stored, files = (spark.createDataFrame(rows, "doc_id string, text string") for rows in (stored, files))
    found = nearest_stored(files, stored)
    assert "row_number" in plan(found)
    assert {tuple(r) for r in found.collect()} == {("a", "b"), ("c", "a"), ("m", "n"), ("x", "a"), ("y", "m")}


def test_texts_are_signed_in_small_slices(monkeypatch):
    sizes, whole = [], minhash._signatures_of_slice
    monkeypatch.setattr(minhash, "_signatures_of_slice", lambda texts, *rest: sizes.append(texts.nbytes) or whole(texts, *rest))
    signed = minhash.signatures_of_array(pa.array(["some words " * 20_000 + str(i) for i in range(12)]), 5, 2, 5)
    assert len(signed) == 12 and max(sizes) < 2 << 20
