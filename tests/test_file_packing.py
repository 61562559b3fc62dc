"""Files of a growing folder are packed once each."""

import os

import pyarrow.parquet as pq

from neardup.plans import jobs
from neardup.streaming import packing


def test_a_growing_directory(spark, tmp_path):
    """Old, hidden, empty and undecodable files, and a call without new ones; all files are made up."""
    folder, store = tmp_path / "texts", str(tmp_path / "store")
    folder.mkdir()
    (folder / "a.txt").write_text("one\r\n")
    (folder / "_b.txt").write_text("two")
    assert jobs.pack_new_job(spark, str(folder), store) == {"n_packed": 2, "n_quarantined": 0}
    for name, content in {"old.txt": b"three", "empty.txt": b"", ".c.txt": b"four", "bad.txt": b"\xa3", "d.md": b"five"}.items():
        (folder / name).write_bytes(content)
    os.utime(folder / "old.txt", (1e9, 1e9))
    for _ in range(2):
        assert jobs.pack_new_job(spark, str(folder), store) == {"n_packed": 5, "n_quarantined": 1}
    packed = packing.read_packed_files(spark, f"{store}/packed").collect()
    assert {r.doc_id: r.text for r in packed} == {"a.txt": "one\r\n", "_b.txt": "two", "old.txt": "three", "empty.txt": "", ".c.txt": "four"}
    aside = spark.read.parquet(f"{store}/packing/quarantine").collect()
    assert [r.path for r in aside] == [f"{folder}/bad.txt"]
