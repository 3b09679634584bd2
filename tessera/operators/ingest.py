"""Ingestion of raw list files into typed tables.

Each ingest returns two DataFrames: the accepted, typed rows and the
rejected lines with a ``reason``.  A bad line rejects only itself.  Inputs
are line tables ``file, line_no, line`` (see :func:`tessera.sources.read_lines`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.credits import parse_credit
from tessera.functions.text import decimal_number, java_trim, strict_long
from tessera.operators.sequence import DEFAULT_BLOCK, fill_forward

#: Header lines at the top of every performer list file.
CAST_LIST_HEADER = 239
#: Header lines at the top of every rating list file.
RATING_LIST_HEADER = 296
#: Shortest rating list line that holds all fixed-width fields.
RATING_LINE_MIN = 33

CREDIT_FIELDS = ("title", "year", "num", "type", "episode", "billing", "role")


def extract_abstracts(lines: DataFrame, lang: str = "es", col: str = "line") -> DataFrame:
    """Abstract text of N-Triples lines tagged ``@<lang>``.

    A line matches when it holds a space-quote after its first character and
    the first ``"@<lang> .`` lies after that.  The text between them keeps
    everything but ``\\"``, which becomes ``"``.  Returns file, line_no, text.
    """
    line = F.col(col)
    first = F.instr(line, ' "')
    tag = F.instr(line, f'"@{lang} .')
    text = F.replace(F.substr(line, first + 2, tag - first - 2), F.lit('\\"'), F.lit('"'))
    return lines.filter((first > 1) & (tag > first)).select("file", "line_no",
                                                           text.alias("text"))


def normalize_credits(credits: DataFrame, col: str = "credit", keep=("file", "line_no")):
    """Parse credit strings; returns (accepted with credit fields, rejected)."""
    parsed = credits.withColumn("__p", parse_credit(java_trim(col)))
    ok = parsed.filter(F.col("__p").isNotNull()).select(
        *keep, *[F.col(f"__p.{f}").alias(f) for f in CREDIT_FIELDS])
    bad = parsed.filter(F.col("__p").isNull()).select(
        *keep, F.col(col).alias("credit"), F.lit("no year token").alias("reason"))
    return ok, bad


def cast_list_lines(lines: DataFrame, skip: int = CAST_LIST_HEADER,
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """Classify performer list lines and attach each credit line's star.

    Returns the non-header, non-empty lines with ``star`` (the block's star,
    null when none), ``credit`` (the text after the first tab, trimmed; null
    without a tab) and ``gender`` from the file name.
    """
    body = lines.filter(F.col("line_no") > skip)
    line = F.col("line")
    tab = F.instr(line, "\t")
    indented = line.startswith("\t")
    is_star_line = (line != "") & ~indented & (tab > 0)
    # a star line carries its star; an empty line ends the block
    marker = (F.when(is_star_line, F.struct(java_trim(F.substr(line, F.lit(1), tab - 1))
                                            .alias("star")))
              .when(line == "", F.struct(F.lit(None).cast("string").alias("star"))))
    marked = body.withColumn("__mark", marker)
    marked = fill_forward(marked, "__mark", "__block", "line_no", part_cols=["file"],
                          block=block)
    gender = (F.when(F.col("file").startswith("actresses"), F.lit("FEMALE"))
              .when(F.col("file").startswith("actors"), F.lit("MALE")))
    credit = F.when(tab > 0, java_trim(F.substr(line, tab + 1, F.length(line))))
    return (marked.filter(line != "")
            .select("file", "line_no", "line", F.col("__block.star").alias("star"),
                    credit.alias("credit"), gender.alias("gender"), (tab > 0).alias("__tab")))


def ingest_cast_list(lines: DataFrame, skip: int = CAST_LIST_HEADER,
                     block: int = DEFAULT_BLOCK):
    """Performer list files into credit rows; returns (accepted, rejected).

    Accepted columns: star, title, year, num, type, episode, billing, role,
    gender, file, line_no.  Rejected: file, line_no, line, reason.
    """
    return split_accepted(classify_cast_list(lines, skip, block))


def classify_cast_list(lines: DataFrame, skip: int = CAST_LIST_HEADER,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every non-header, non-empty line with its parsed credit and a
    ``reason`` that is null for accepted lines."""
    cl = cast_list_lines(lines, skip, block).withColumn("__p", parse_credit(F.col("credit")))
    reason = (F.when(~F.col("__tab"), F.lit("no tab"))
              .when(F.col("star").isNull(), F.lit("no star"))
              .when(F.col("__p").isNull(), F.lit("no year token")))
    cl = cl.withColumn("reason", reason)
    return cl.select("star", *[F.col(f"__p.{f}").alias(f) for f in CREDIT_FIELDS], "gender",
                     "file", "line_no", "line", "reason")


def split_accepted(rows: DataFrame):
    """(accepted rows without line and reason, rejected file/line_no/line/reason)."""
    ok = rows.filter(F.col("reason").isNull()).drop("line", "reason")
    bad = rows.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
    return ok, bad


def write_split(rows: DataFrame, path: str) -> None:
    """Write accepted and rejected rows in one pass, under ``accepted=true``
    and ``accepted=false``."""
    (rows.withColumn("accepted", F.col("reason").isNull())
     .write.partitionBy("accepted").parquet(path))


def read_accepted(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """The accepted rows of :func:`write_split`, also when there are none."""
    ok, _ = split_accepted(rows)
    schema = T.StructType([*rows.schema.fields, T.StructField("accepted", T.BooleanType())])
    return spark.read.schema(schema).parquet(path).filter("accepted").select(*ok.columns)


def cast_list_credits(lines: DataFrame, skip: int = CAST_LIST_HEADER):
    """Credit strings of performer lists (every body line with a tab), parsed.

    Returns (accepted: file, line_no and credit fields; rejected: file,
    line_no, credit, reason).
    """
    tab = F.instr("line", "\t")
    body = lines.filter((F.col("line_no") > skip) & (tab > 0))
    return normalize_credits(body.withColumn(
        "credit", java_trim(F.substr("line", tab + 1, F.length("line")))), "credit")


def ingest_rating_list(lines: DataFrame, skip: int = RATING_LIST_HEADER):
    """Fixed-width rating list files into rating rows; returns (accepted, rejected).

    0-based columns: [6,16) distribution, [17,25) votes, [26,31) score, the
    credit from 32.  Accepted columns: dist, votes, score, title, year, num,
    type, episode, file, line_no.
    """
    return split_accepted(classify_rating_list(lines, skip))


def classify_rating_list(lines: DataFrame, skip: int = RATING_LIST_HEADER) -> DataFrame:
    """Every non-header line with its parsed fields and a ``reason`` that is
    null for accepted lines."""
    body = lines.filter(F.col("line_no") > skip)
    line = F.col("line")
    votes = strict_long(java_trim(F.substr(line, F.lit(18), F.lit(8))))
    score = decimal_number(java_trim(F.substr(line, F.lit(27), F.lit(5))))
    credit = java_trim(F.substr(line, F.lit(33), F.length(line)))
    rows = body.select("file", "line_no", "line",
                       F.substr(line, F.lit(7), F.lit(10)).alias("dist"),
                       votes.alias("votes"), score.alias("score"),
                       parse_credit(credit).alias("__p"))
    reason = (F.when(F.length(line) < RATING_LINE_MIN, F.lit("short line"))
              .when(F.col("votes").isNull(), F.lit("bad votes"))
              .when(F.col("score").isNull(), F.lit("bad score"))
              .when(F.col("__p").isNull(), F.lit("no year token")))
    rows = rows.withColumn("reason", reason)
    return rows.select(
        "dist", "votes", "score",
        *[F.col(f"__p.{f}").alias(f) for f in ("title", "year", "num", "type", "episode")],
        "file", "line_no", "line", "reason")


def filmographies(credits: DataFrame) -> DataFrame:
    """Per (star, gender): the sorted list of distinct credits.

    Two credits are the same when title, year, type, role and billing agree
    (nulls equal; episode and num are ignored); the one with the smallest
    (file, line_no) is kept.  Lists sort by title, year, type order, role,
    billing, nulls first.
    """
    from tessera.functions.credits import type_ordinal
    ident = ["star", "gender", "title", "year", "type", "role", "billing"]
    kept = credits.groupBy(*ident).agg(F.min_by(
        F.struct("num", "episode"), F.struct("file", "line_no")).alias("__k"))
    entry = F.struct(
        F.col("title"), F.col("year"), type_ordinal("type").alias("__t"), F.col("role"),
        F.col("billing"),
        F.struct("title", "year", F.col("__k.num").alias("num"), "type",
                 F.col("__k.episode").alias("episode"), "billing", "role").alias("c"))
    lists = kept.groupBy("star", "gender").agg(F.array_sort(F.collect_list(entry)).alias("__l"))
    return lists.select("star", "gender", F.transform("__l", lambda e: e["c"]).alias("credits"))
