"""Packing a growing folder of text files, each file once.

New files come as a stream of listings (``path, modification_time, content``).
Each batch adds its readable files to the packed corpus and sets the others
aside, in folders of its own that a repeated batch replaces.  The paths seen so
far are kept in folders by hash, so a file that is listed again later is not
packed again, and a batch reads only the paths that may be its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neardup.sources import files
from neardup.streaming.bandindex import KeyedTable
from neardup.streaming.jobs import StreamPaths

LISTING_SCHEMA = "path string, modification_time timestamp, length long, content binary"
# Spark passes over files older than this, counted from the newest one; old files must be packed too.
_ANY_AGE = "365000d"


def read_listing_stream(spark: SparkSession, path: str, name_glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Listings that are kept as Parquet files: each new file in ``path`` lists new texts with their contents."""
    reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFileAge", _ANY_AGE)
    for option, value in (("pathGlobFilter", name_glob), ("maxFilesPerTrigger", files_per_batch)):
        reader = reader.option(option, value) if value else reader
    return reader.parquet(path)


def read_file_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``.txt`` files of a folder as they appear, but for empty and hidden ones, which Spark doesn't read."""
    found = (spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("pathGlobFilter", "*.txt").option("maxFileAge", _ANY_AGE).load(source_dir))
    return found.where("length > 0").select(files.path_in(source_dir, files.file_name("path")), F.col("modificationTime").alias("modification_time"), "length", "content")


def run_file_packing(listings: DataFrame, source_dir: str, paths: StreamPaths) -> None:
    """Pack all files listed so far that lie directly in ``source_dir``; a later call takes only new ones.

    Packed files go to ``paths.output``, and the paths of files that are not valid UTF-8 to ``quarantine`` under
    ``paths.side``. A batch lists each file once.
    """
    seen = KeyedTable(f"{paths.side}/seen", "path", "path string")

    def write(batch: DataFrame, batch_id: int) -> None:
        taken = files.taken_files(batch.select("path", "modification_time", "content"), source_dir).persist()
        known = seen.of(taken.select(F.col("path").alias("key")), batch_id - 1)
        rows = files.decode_files(taken.join(known, "path", "left_anti"))
        rows.where("valid").select("doc_id", "text", "modification_time").write.mode("overwrite").parquet(f"{paths.output}/batch={batch_id}")
        rows.where("not valid").select("path", "modification_time").write.mode("overwrite").parquet(f"{paths.side}/quarantine/batch={batch_id}")
        seen.write(taken.select("path"), batch_id)
        taken.unpersist()

    listings.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write).trigger(availableNow=True).start().awaitTermination()


def read_packed_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, text, modification_time)`` of all files packed so far."""
    return spark.read.schema("doc_id string, text string, modification_time timestamp").parquet(path).drop("batch")
