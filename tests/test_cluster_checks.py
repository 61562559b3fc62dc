import itertools
import time

from neardup.functions import text as tx
from neardup.plans import ingest


def test_incoming_files_are_merged_once(spark, small_dir, monkeypatch):
    """The verdicts start from persisted rows, so no file is read and decoded again for them."""
    judged = []
    monkeypatch.setattr(ingest, "judged_clusters", lambda docs, k, check=ingest.judged_clusters: judged.append(docs) or check(docs, k))
    found = ingest.ingest_and_cluster(spark, small_dir)
    assert judged[0].is_cached
    assert not any("incoming_files" in path for path in found.inputFiles())


def test_a_long_run_of_spaces_takes_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b \n",)], "text string")
    start = time.time()
    assert df.select(tx.tokens("text").alias("t")).first().t == ["a", "b"]
    assert time.time() - start < 10
