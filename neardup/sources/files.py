"""Raw text files and packed key/text records.

Packing turns a directory of ``.txt`` files into ``(doc_id, text)`` rows: the
id is the file name, the text the whole content decoded as UTF-8 and kept
byte for byte (a byte-order mark, CRLF and surrounding white space stay).
Files whose bytes are not valid UTF-8 are dropped and counted.

The packed format read by the clustering jobs is a Hadoop SequenceFile of
``Text`` keys and values; it is written and read through the RDD API because
DataFrames have no SequenceFile source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from neardup.session import scratch_path

TEXT = "org.apache.hadoop.io.Text"
CORPUS_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType(), False),
                              T.StructField("text", T.StringType(), True)])


def file_name(path) -> F.Column:
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def taken_files(listing: DataFrame, source_dir: str) -> DataFrame:
    """Files directly in ``source_dir`` whose name ends with ``.txt`` (case-sensitive).

    ``listing`` has ``path`` and ``content`` (binary), as Spark's
    ``binaryFile`` source gives them.
    """
    prefix = source_dir.rstrip("/") + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return listing.where(F.col("path").startswith(prefix) & ~rest.contains("/") & rest.endswith(".txt"))


def decode_files(taken: DataFrame) -> DataFrame:
    """``(doc_id, text, valid, *other columns)``: UTF-8 text of each file, ``valid`` false when undecodable."""
    raw = F.col("content").cast("string")
    return taken.select(file_name("path").alias("doc_id"),
                        F.when(F.is_valid_utf8(raw), raw).alias("text"),
                        F.is_valid_utf8(raw).alias("valid"),
                        *[c for c in taken.columns if c not in ("content",)])


def pack_files(listing: DataFrame, source_dir: str) -> DataFrame:
    """``(doc_id, text)`` of every readable ``.txt`` file directly in ``source_dir``."""
    return decode_files(taken_files(listing, source_dir)).where("valid").select("doc_id", "text")


def pack_counts(listing: DataFrame, source_dir: str) -> DataFrame:
    """One row ``(n_found, n_dropped)``: ``.txt`` files taken and files dropped as undecodable."""
    d = decode_files(taken_files(listing, source_dir))
    return d.agg(F.count("*").alias("n_found"), F.sum((~F.col("valid")).cast("long")).alias("n_dropped"))


def unusual_files(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The listing of the ``.txt`` files that Spark's file source skips: empty ones and names starting with ``_`` or ``.``.

    Hidden files are copied to the shared scratch folder under names that Spark
    reads. The result is None if there are no such files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    conf = spark._jsc.hadoopConfiguration()
    system = path(source_dir).getFileSystem(conf)
    # Names alone tell most files apart, so only the few unusual ones come to the driver.
    unusual = [(f.getPath(), f.getPath().getName(), f.getLen(), f.getModificationTime())
               for f in system.listStatus(path(source_dir)) if f.isFile() and f.getPath().getName().endswith(".txt")
               and (f.getLen() == 0 or f.getPath().getName()[0] in "._")]
    if not unusual:
        return None
    hidden = scratch_path(spark, "hidden-files")
    target = path(hidden).getFileSystem(conf)
    target.mkdirs(path(hidden))
    for i, (file, _, size, _) in enumerate(unusual):
        if size:
            spark._jvm.org.apache.hadoop.fs.FileUtil.copy(system, file, target, path(hidden, f"{i}.txt"), False, conf)
    known = spark.createDataFrame([(f"{i}.txt", name, size, time) for i, (_, name, size, time) in enumerate(unusual)],
                                  "copy string, name string, length long, time long")
    contents = spark.read.format("binaryFile").load(hidden).select(file_name("path").alias("copy"), "content")
    return known.join(contents, "copy", "left").select(path_in(source_dir, "name"), F.timestamp_millis("time").alias("modification_time"), "length",
                                                       F.coalesce("content", F.lit("").cast("binary")).alias("content"))


def path_in(source_dir: str, name) -> F.Column:
    """The ``path`` of a file name under ``source_dir`` as given."""
    return F.concat(F.lit(source_dir.rstrip("/") + "/"), F.col(name) if isinstance(name, str) else name).alias("path")


def read_file_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """``(path, modification_time, length, content)`` of the ``.txt`` files of a real directory.

    ``path`` is the file's name under ``source_dir`` as given, so relative
    folders and ones without a scheme work too. Subfolders are not read.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(source_dir).where("length > 0").select(
        path_in(source_dir, file_name("path")), F.col("modificationTime").alias("modification_time"), "length", "content")
    unusual = unusual_files(spark, source_dir)
    return listing if unusual is None else listing.unionByName(unusual)


def write_packed(docs: DataFrame, path: str) -> None:
    """Write ``(doc_id, text)`` as a SequenceFile of ``Text`` keys and values (a folder of parts)."""
    records = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).rdd.map(tuple)
    # The types are named, as an empty corpus has no record to infer them from.
    records.saveAsNewAPIHadoopFile(path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat", TEXT, TEXT)


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Read a packed corpus back as ``(doc_id, text)``."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, CORPUS_SCHEMA)
