"""Line files: read UTF-8 text (plain or gzip) with file names and dense line
numbers, and write one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str], numbered: bool = True) -> DataFrame:
    """Read text files into ``file, line_no, line`` (or just ``file, line``).

    ``file`` is the base name of each file without a ``.gz`` suffix (files
    written under a ``file=<name>`` folder take that name instead).  Line
    numbers are 1-based and dense in file order, even when a large plain
    file is read in several splits: each row takes its place inside its split
    from ``monotonically_increasing_id`` (consecutive within a split), and the
    splits of a file are laid end to end through a one-row-per-split table.
    Gzip files are never split, so parallelism comes from having many files.
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("recursiveFileLookup", "false").option("lineSep", "\n")
    raw = reader.text(paths)
    has_partition_name = "file" in raw.columns
    if has_partition_name:  # a declared type keeps names such as 007 as they are
        raw = reader.schema("value string, file string").text(paths)
    name = F.col("file") if has_partition_name else F.regexp_replace(
        F.regexp_extract(F.col("_metadata.file_path"), r"[^/]*$", 0), r"\.gz$", "")
    rows = raw.select(
        name.alias("file"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__mid"),
        F.col("value").alias("line"))
    if not numbered:
        return rows.select("file", "line")
    splits = rows.groupBy("__path", "__split").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    # one row per split: the splits of a file in byte order
    before = Window.partitionBy("__path").orderBy("__split").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    out = rows.join(splits.select("__path", "__split", "__off", "__first"),
                    ["__path", "__split"])
    line_no = F.col("__off") + (F.col("__mid") - F.col("__first")) + 1
    return out.select("file", line_no.cast("long").alias("line_no"), "line")


def write_lines(df: DataFrame, path: str, col: str = "line", gzip: bool = False,
                order_by=None, mode: str = "errorifexists") -> None:
    """Write one UTF-8 line per row.

    With ``order_by`` the rows are range-partitioned and sorted first, so the
    part files, read in name order, hold the lines in that order.
    """
    out = df.select(F.col(col).cast("string").alias("value"))
    if order_by is not None:
        keys = [order_by] if isinstance(order_by, str) else list(order_by)
        out = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
               .select(F.col(col).cast("string").alias("value")))
    writer = out.write.mode(mode)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)
