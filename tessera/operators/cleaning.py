"""Cleaning of raw tab-separated dumps (tweets, users, geo fields) and
shaping of cleaned tweets into keyed, event-timed records.

The expected width of a file is the width of its first line: a one-row-per-
file table joined back to the lines, never a window over a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import contains_any, field_width, java_trim, tab_fields
from tessera.session import checkpoint_root

#: Raw tweet fields kept by tweet cleaning (0-based) and their names.
TWEET_FIELDS = {1: "event_time", 2: "other_time", 3: "tweet_id", 5: "user_id",
                9: "kind", 10: "lang", 11: "text", 13: "c13"}
#: Raw user fields kept by user cleaning (0-based); columns are named cN.
USER_FIELDS = (1, 4, 5, 6, 8, 9, 10, 11, 12, 16, 17, 18, 19)
#: Raw tweet fields kept by geo cleaning (0-based) and their names.
GEO_FIELDS = {1: "event_time", 2: "other_time", 3: "tweet_id", 28: "c28", 29: "c29",
              31: "c31", 32: "c32", 33: "c33"}
#: The text that marks a missing value in the dumps.
MISSING = "NULL"
#: Event time layout of tweets (UTC).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
#: Tasks that the lines of one file are dealt to when they meet its width.
SALTS = 64


def with_widths(lines: DataFrame) -> DataFrame:
    """Add ``width`` (fields, trailing empty ones not counted) and
    ``expected`` (the width of the file's line 1)."""
    rows = (lines.withColumn("width", field_width("line"))
            .withColumn("__s", F.pmod(F.col("line_no"), F.lit(SALTS)).cast("int")))
    firsts = rows.filter(F.col("line_no") == 1).select(
        F.col("file").alias("__f"), F.col("width").alias("expected"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("__t"))
    return rows.join(firsts, (rows["file"] == firsts["__f"]) & (rows["__s"] == firsts["__t"]),
                     "left").drop("__f", "__s", "__t")


def split_uneven_rows(lines: DataFrame, min_width: int = 0):
    """(kept, rejected): rejected rows differ in width from the file's line 1
    or are narrower than ``min_width``."""
    rows = with_widths(lines)
    good = (F.col("width") == F.col("expected")) & (F.col("width") >= min_width)
    good = F.coalesce(good, F.lit(False))
    return rows.filter(good), rows.filter(~good)


def uneven_rows(lines: DataFrame) -> DataFrame:
    """Lines whose width differs from their file's line 1:
    file, line_no, width, expected."""
    rows = with_widths(lines)
    return rows.filter(~F.coalesce(F.col("width") == F.col("expected"), F.lit(False))).select(
        "file", "line_no", "width", "expected")


def project_fields(kept: DataFrame, fields: dict[int, str], keep=()) -> DataFrame:
    """The numbered tab-separated fields of each line, trimmed, under their names."""
    parts = tab_fields("line")
    return kept.select("file", "line_no", *keep, *[java_trim(F.get(parts, i)).alias(name)
                                             for i, name in fields.items()])


def _cleaned(lines: DataFrame, fields: dict[int, str], min_width: int, store: bool):
    """(rows with the fields, rejected rows); ``store`` keeps both, marked and cleaned
    once, in the checkpoint folder for several uses."""
    rows = with_widths(lines)
    even = F.coalesce((F.col("width") == F.col("expected")) & (F.col("width") >= min_width),
                      F.lit(False))
    rows = project_fields(rows.withColumn("__even", even), fields, keep=("width", "__even"))
    if store:
        checkpoint_root(lines.sparkSession)
        rows = rows.checkpoint()
    return (rows.filter("__even").drop("width", "__even"),
            rows.filter("not __even").select("file", "line_no", "width"))


def clean_tweets(lines: DataFrame, store: bool = False):
    """(tweets, rejected) of a raw tweet dump; tweets keep eight trimmed fields."""
    return _cleaned(lines, TWEET_FIELDS, max(TWEET_FIELDS) + 1, store)


def clean_users(lines: DataFrame, store: bool = False):
    """(users, rejected) of a raw user dump; no deduplication."""
    return _cleaned(lines, {i: f"c{i}" for i in USER_FIELDS}, max(USER_FIELDS) + 1, store)


def clean_geo(lines: DataFrame, store: bool = False):
    """(geo rows, rejected): geo fields of tweets, dropping rows where exactly
    five of the eight trimmed fields are the missing-value text."""
    geo, bad = _cleaned(lines, GEO_FIELDS, max(GEO_FIELDS) + 1, store)
    nulls = sum((F.col(n) == MISSING).cast("int") for n in GEO_FIELDS.values())
    return geo.filter(nulls != 5), bad


def keyword_filter(df: DataFrame, col: str, keywords) -> DataFrame:
    """Rows whose lower-cased ``col`` contains any keyword; each row once."""
    return df.filter(contains_any(col, keywords))


def parse_event_time(c) -> F.Column:
    """Strict UTC parse of ``yyyy-MM-dd HH:mm:ss``: impossible dates and any
    extra text (such as fractional seconds) give null."""
    s = F.col(c) if isinstance(c, str) else c
    shaped = s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    ts = F.try_to_timestamp(F.concat(s, F.lit(" +0000")),
                            F.lit(EVENT_TIME_FORMAT + " Z"))
    return F.when(shaped, ts)


def to_event_records(tweets: DataFrame, fields=tuple(TWEET_FIELDS.values()),
                     time_field: str = "event_time", key_field: str = "tweet_id"):
    """(records, rejected): keyed, event-timed records of cleaned tweets.

    ``value`` is the cleaned line (the fields joined by tabs), ``key`` the
    tweet id, ``timestamp`` the strictly parsed event time.
    """
    value = F.concat_ws("\t", *[F.col(f) for f in fields])
    ts = parse_event_time(time_field)
    rows = tweets.select("file", "line_no", F.col(key_field).alias("key"),
                         value.alias("value"), ts.alias("timestamp"))
    reason = F.when(F.lit(len(fields)) <= 2, F.lit("too few fields")).when(
        F.col("timestamp").isNull(), F.lit("bad event time"))
    rows = rows.withColumn("reason", reason)
    ok = rows.filter(F.col("reason").isNull()).drop("reason")
    return ok, rows.filter(F.col("reason").isNotNull())
