import os

import pytest

from neardup.plans import jobs
from neardup.sources import files, stored


@pytest.fixture(scope="module")
def articles(data_dir):
    return os.path.join(data_dir, "sf0.001", "articles.parquet")


def test_pack_job_on_a_directory(spark, tmp_path):
    src = tmp_path / "incoming"
    (src / "sub").mkdir(parents=True)
    (src / "a.txt").write_bytes(b"one\r\ntwo\n")
    (src / "b c.txt").write_bytes(b"spaced name")
    (src / "bom.txt").write_bytes("\ufeffmarked".encode("utf-8"))
    (src / "bad.txt").write_bytes(b"\xa3")  # made up for the test: a Latin-1 pound sign, not valid UTF-8
    (src / "X.TXT").write_bytes(b"upper")
    (src / "n.md").write_bytes(b"markdown")
    (src / "empty.txt").write_bytes(b"")
    (src / ".hidden.txt").write_bytes(b"hidden")
    (src / "_draft.txt").write_bytes(b"draft")
    (src / "_empty.txt").write_bytes(b"")
    (src / "sub" / "z.txt").write_bytes(b"nested")
    out = str(tmp_path / "packed")
    figures = jobs.pack_job(spark, str(src), out)
    assert figures == {"n_found": 8, "n_dropped": 1}
    got = {r.doc_id: r.text for r in files.read_packed(spark, out).collect()}
    assert got == {"a.txt": "one\r\ntwo\n", "b c.txt": "spaced name", "bom.txt": "\ufeffmarked", "empty.txt": "", ".hidden.txt": "hidden",
                   "_draft.txt": "draft", "_empty.txt": ""}


def test_packed_records_cluster_and_validate(spark, tmp_path):
    src = tmp_path / "texts"
    src.mkdir()
    words = [f"w{i}" for i in range(120)]
    for name, text in (("a", words), ("b", words[:-1] + ["end"]), ("c", words[::-1])):
        (src / f"{name}.txt").write_text(" ".join(text))
    packed, clusters = str(tmp_path / "packed"), str(tmp_path / "clusters")
    listing = files.read_file_listing(spark, str(src))
    assert {r.path for r in listing.collect()} == {f"{src}/{n}.txt" for n in "abc"}
    assert jobs.pack_job(spark, f"file:{src}/", packed)["n_found"] == 3
    jobs.lsh_clusters_job(spark, 5, 100, 20, packed, clusters, packed=True)
    assert sorted(r.value for r in spark.read.text(clusters).collect()) == ["a.txt b.txt", "c.txt"]
    found = jobs.validate_clusters_job(spark, 5, packed, clusters, str(tmp_path / "verdicts"), packed=True)
    assert found == {"n_valid": 2, "n_invalid": 0, "n_set_aside": 0}


def test_update_keeps_the_stored_corpus_and_clusters_current(spark, tmp_path):
    """Two rounds of made-up files; the second one replaces a text and adds a copy."""
    store, words = str(tmp_path / "store"), [f"w{i}" for i in range(120)]
    first, second = tmp_path / "first", tmp_path / "second"
    first.mkdir()
    second.mkdir()
    for name, text in (("a", words), ("b", words[:-1] + ["end"]), ("c", words[::-1])):
        (first / f"{name}.txt").write_text(" ".join(text))
    (second / "b.txt").write_text("something else")
    (second / "d.txt").write_text(" ".join(words[::-1]))
    (second / "bad.txt").write_bytes(b"\xa3")  # made up for the test: not valid UTF-8
    found = jobs.update_job(spark, str(first), store)
    assert found["merge"] == {"n_found": 3, "n_dropped": 0, "inserted": 3, "replaced": 0}
    assert found["clusters"] == {"n_clusters": 2, "added": 2, "removed": 0, "valid": 2, "valid_any": 2, "valid_all": 2}
    found = jobs.update_job(spark, str(second), store)
    assert found["merge"] == {"n_found": 3, "n_dropped": 1, "inserted": 1, "replaced": 1}
    assert found["clusters"] == {"n_clusters": 3, "added": 3, "removed": 2, "valid": 3, "valid_any": 3, "valid_all": 3}
    corpus = {r.doc_id: (r.text[:9], r.source) for r in stored.read_latest(spark, f"{store}/corpus").collect()}
    assert corpus == {"a.txt": ("w0 w1 w2 ", "incoming"), "b.txt": ("something", "incoming"),
                      "c.txt": ("w119 w118", "incoming"), "d.txt": ("w119 w118", "incoming")}
    lines = ["a.txt", "b.txt", "c.txt d.txt"]
    assert sorted(r.value for r in spark.read.text(f"{store}/cluster_file").collect()) == lines
    assert sorted(tuple(r.members) for r in stored.read_latest(spark, f"{store}/clusters").collect()) == [tuple(x.split()) for x in lines]
    lists = spark.read.text(f"{store}/verdicts")
    assert sorted(r.value for r in lists.where("verdict = 'valid_all' and outcome = 'passed'").collect()) == lines
    assert lists.where("outcome = 'failed'").isEmpty()
