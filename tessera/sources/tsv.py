"""Headerless, unquoted tab-separated text: film credit and rating records,
key/count files, and ``(a,b,...)`` tuple text.

Reading goes through ``spark.read.text`` and ``split`` rather than the CSV
reader, so no quote, escape or comment rule can swallow a tab; every field is
then cast with a ``try_`` cast or a strict pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import strict_long

#: Film credit records, in file order.
ROLES_SCHEMA = T.StructType([
    T.StructField("star", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("num", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("episode", T.StringType()),
    T.StructField("billing", T.IntegerType()),
    T.StructField("role", T.StringType()),
    T.StructField("gender", T.StringType()),
])

#: Film rating records, in file order.
RATINGS_SCHEMA = T.StructType([
    T.StructField("dist", T.StringType()),
    T.StructField("votes", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("num", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("episode", T.StringType()),
])

#: Key/count files of earlier counting runs.
COUNTS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("count", T.LongType()),
])

#: Integer fields written as -1 when missing (the list convention).
MINUS_ONE_FIELDS = ("year", "billing")


def _render(field: T.StructField, minus_one=MINUS_ONE_FIELDS) -> Column:
    c = F.col(field.name)
    missing = F.lit("-1") if field.name in minus_one else F.lit("null")
    return F.coalesce(c.cast("string"), missing)


def tsv_line(df: DataFrame, schema: T.StructType | None = None) -> Column:
    """One TSV line per row: fields in schema order, missing as ``null``/-1."""
    schema = schema or df.schema
    return F.concat_ws("\t", *[_render(f) for f in schema.fields])


def write_tsv(df: DataFrame, path: str, schema: T.StructType | None = None,
              gzip: bool = False, order_by=None, mode: str = "errorifexists") -> None:
    """Write headerless TSV text; ``order_by`` writes in that global order."""
    out = df
    if order_by is not None:
        keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.select(tsv_line(df, schema).alias("value")).write.mode(mode)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def parse_tsv(lines: DataFrame, schema: T.StructType, col: str = "line",
              keep=()) -> DataFrame:
    """Split TSV lines into typed ``schema`` fields.

    The text ``null`` and empty fields become SQL null, as does ``-1`` in the
    integer fields that use it for missing values.  Unparsable numbers are
    null rather than errors.
    """
    parts = F.split(F.col(col), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when((raw != "null") & (raw != ""), raw)
        if isinstance(f.dataType, T.StringType):
            val = raw
        else:
            val = raw.try_cast(f.dataType)
            if f.name in MINUS_ONE_FIELDS:
                val = F.when(val != -1, val)
        cols.append(val.alias(f.name))
    return lines.select(*keep, *cols)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless TSV files (plain or gzip) with a declared schema."""
    return parse_tsv(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line"), schema)


def parse_counts(lines: DataFrame, col: str = "line", keep=()) -> DataFrame:
    """``key<TAB>count`` lines into ``key`` and a strict 64-bit ``count``.

    The key is field 0 exactly as written (``null`` and the empty string are
    ordinary keys).  The count is null when field 1 is missing, empty, not an
    optional minus sign and digits, or out of range.  Later fields are ignored.
    """
    parts = F.split(F.col(col), "\t", -1)
    return lines.select(*keep, F.get(parts, 0).alias("key"),
                        strict_long(F.get(parts, 1)).alias("count"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read key/count files written by :func:`write_counts` or earlier runs."""
    return parse_counts(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line"))


def write_counts(df: DataFrame, path: str, key: str = "key", count: str = "count",
                 order_by=None, gzip: bool = False, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>count`` lines, optionally in a global order."""
    out = df
    if order_by is not None:
        keys = [order_by] if isinstance(order_by, (str, Column)) else list(order_by)
        out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    line = F.concat_ws("\t", F.col(key), F.col(count).cast("string"))
    writer = out.select(line.alias("value")).write.mode(mode)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)


def tuple_line(*cols) -> Column:
    """Unescaped ``(a,b,...)`` text, as JVM tuples print."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_tuples(df: DataFrame, path: str, cols, gzip: bool = False,
                 mode: str = "errorifexists") -> None:
    """Write one ``(a,b,...)`` line per row."""
    writer = df.select(tuple_line(*cols).alias("value")).write.mode(mode)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)
