"""Tables that jobs bring up to date: each write adds a whole new version beside the earlier ones.

Readers take the latest version, so they never see half of a write, and a job
can build the next version from the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _last_version(spark: SparkSession, path: str) -> int:
    """Number of the latest finished version, 0 if there is none."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    done = system.globStatus(spark._jvm.org.apache.hadoop.fs.Path(folder, "version=*/_SUCCESS")) or []
    return max((int(file.getPath().getParent().getName().split("=")[1]) for file in done), default=0)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the table, or None before the first one."""
    last = _last_version(spark, path)
    return spark.read.parquet(f"{path}/version={last}") if last else None


def write_next(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as the table's next version and read them back."""
    version = f"{path}/version={_last_version(rows.sparkSession, path) + 1}"
    # An unfinished version of that number is replaced.
    rows.write.mode("overwrite").parquet(version)
    return rows.sparkSession.read.parquet(version)


def write_verdict_lists(verdicts: DataFrame, path: str, verdict_columns: tuple[str, ...] = ("valid", "valid_any", "valid_all")) -> None:
    """Lists of clusters, one a line, in a folder for each verdict and outcome (and for each ``run_id``, if there is one)."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("verdict"), F.when(F.col(c), "passed").otherwise("failed").alias("outcome")) for c in verdict_columns]))
    runs = [c for c in verdicts.columns if c == "run_id"]
    lists = verdicts.select(*runs, F.array_join("members", " ").alias("value"), each.alias("v")).select(*runs, "v.*", "value")
    lists.write.mode("overwrite").partitionBy(*runs, "verdict", "outcome").text(path)
