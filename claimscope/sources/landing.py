"""Read a landing folder of CSV files (plain or gzip) as a listing and as numbered lines.

The listing comes from the ``binaryFile`` source without its content column, so
no file is opened to list it. Lines come from the ``text`` source with their
1-based numbers (the header is line 1); ``.gz`` files are decompressed by their
extension. Both give the same relative ``file_path``, so they feed the loaders in
``claimscope.operators.loading`` directly.

Spark reads a large plain file in splits, each by a task of its own. A line's
number is its place in its split plus the number of lines in the file's earlier
splits, so no task ever holds a whole file. Gzip files can't be split; they are
read line by line by one task each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _qualified(spark: SparkSession, folder: str) -> str:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path).toString()).rstrip("/")


def _relative(spark: SparkSession, folder: str, uri: Column) -> Column:
    prefix = _qualified(spark, folder) + "/"
    return F.url_decode(F.substring(uri, len(prefix) + 1, 1 << 30))


def list_landing_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file under ``folder``: relative path, size in bytes and modification time."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder))
    return files.select(_relative(spark, folder, F.col("path")).alias("file_path"),
                        F.col("length").alias("byte_size"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_landing_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every line of every file under ``folder``: relative path, line number, text."""
    text = (spark.read.format("text").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").option("pathGlobFilter", glob).load(folder))
    return number_lines(text.select(
        _relative(spark, folder, F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"), "value"))


def number_lines(text: DataFrame) -> DataFrame:
    """Number the lines of each file: file_path, line_number, line_text.

    ``text`` holds lines as the ``text`` source reads them (``value``), with their file's path and
    where their split starts in it (``split_start``). A carriage return at a line's end is dropped.
    """
    # Ids rise by one from line to line of a split, as a task reads splits one after another.
    rows = text.withColumn("_row", F.monotonically_increasing_id())
    before = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = (rows.groupBy("file_path", "split_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))))
    # One row for each split, so a few bytes for 128 MB of text: small enough to broadcast.
    return rows.join(F.broadcast(splits), ["file_path", "split_start"]).select(
        "file_path", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_number"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"))


def with_targets(listing: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Add ``target_table`` from file-name prefixes, e.g. ``{"claims_": "subsidy_claims"}``."""
    name = F.regexp_extract("file_path", r"[^/]*$", 0)
    target = None
    for prefix, table in targets.items():
        cond = name.startswith(prefix)
        target = F.when(cond, F.lit(table)) if target is None else target.when(cond, F.lit(table))
    return listing.withColumn("target_table", target)
