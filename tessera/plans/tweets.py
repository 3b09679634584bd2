"""Tweet jobs: cleaning of raw dumps, keyword filtering, record shaping and
publishing, and batch burst grading over the record table ``tweet_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import EARTHQUAKE_KEYWORDS, contains_any, letter_words
from tessera.operators import cleaning as K
from tessera.operators.bursts import burst_levels
from tessera.operators.counts import count_keys
from tessera.plans.corpus import sql_words
from tessera.session import table, work_dir
from tessera.sources.topic import publish, read_topic_batch


def _tweet_lines(spark, data_dir):
    return table(spark, data_dir, "raw_tweets")


def _write_gzip_tsv(df: DataFrame, cols, path: str) -> None:
    (df.repartitionByRange("file", "line_no").sortWithinPartitions("file", "line_no")
     .select(F.concat_ws("\t", *cols).alias("value"))
     .write.option("compression", "gzip").text(path))


def clean_tweets_job(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Cleaned tweets (eight trimmed fields), written as gzip TSV in file
    order; uneven lines written apart."""
    tweets, bad = K.clean_tweets(_tweet_lines(spark, data_dir), store=True)
    out_dir = out_dir or work_dir(spark, "clean-tweets")
    bad.write.parquet(f"{out_dir}/uneven")
    _write_gzip_tsv(tweets, list(K.TWEET_FIELDS.values()), f"{out_dir}/tweets")
    return tweets


def clean_users_job(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Cleaned users (thirteen trimmed fields, no deduplication)."""
    users, bad = K.clean_users(table(spark, data_dir, "raw_users"), store=True)
    out_dir = out_dir or work_dir(spark, "clean-users")
    bad.write.parquet(f"{out_dir}/uneven")
    _write_gzip_tsv(users, [f"c{i}" for i in K.USER_FIELDS], f"{out_dir}/users")
    return users


def clean_geo_job(spark: SparkSession, data_dir: str,
                  out_dir: str | None = None) -> DataFrame:
    """Geo fields of raw tweets, dropping rows with exactly five missing."""
    geo, bad = K.clean_geo(_tweet_lines(spark, data_dir), store=True)
    out_dir = out_dir or work_dir(spark, "clean-geo")
    bad.write.parquet(f"{out_dir}/uneven")
    _write_gzip_tsv(geo, list(K.GEO_FIELDS.values()), f"{out_dir}/geo")
    return geo


def uneven_rows_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the raw user and tweet dumps whose width differs from their
    file's first line."""
    users = K.uneven_rows(table(spark, data_dir, "raw_users")).select(
        F.lit("raw_users").alias("table"), "*")
    tweets = K.uneven_rows(_tweet_lines(spark, data_dir)).select(
        F.lit("raw_tweets").alias("table"), "*")
    return users.unionByName(tweets)


def keyword_filter_tweets(spark: SparkSession, data_dir: str,
                          keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Cleaned tweets whose text mentions any keyword."""
    tweets, _ = K.clean_tweets(_tweet_lines(spark, data_dir))
    return K.keyword_filter(tweets, "text", keywords)


def keyword_tweet_word_count(spark: SparkSession, data_dir: str,
                             keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Word counts of the tweets that mention a keyword."""
    matched = keyword_filter_tweets(spark, data_dir, keywords)
    return count_keys(matched.select(F.explode(letter_words("text")).alias("word")), "word")


def tweet_records(spark: SparkSession, data_dir: str):
    """(records, rejected): keyed, event-timed records of cleaned tweets."""
    tweets, _ = K.clean_tweets(_tweet_lines(spark, data_dir))
    return K.to_event_records(tweets)


def tweet_record_publish(spark: SparkSession, data_dir: str, topic: str | None = None,
                         servers: str | None = None) -> DataFrame:
    """Shape cleaned tweets into records and publish them to one topic
    partition in file order; rejected rows are written apart."""
    records, bad = tweet_records(spark, data_dir)
    topic = topic or work_dir(spark, "tweets-topic")
    bad.write.parquet(f"{topic}-rejected")
    publish(records, topic, servers, order=["file", "line_no"])
    return records.select("file", "line_no", "key", "value", "timestamp")


def topic_roundtrip(spark: SparkSession, data_dir: str, topic: str | None = None,
                    servers: str | None = None) -> DataFrame:
    """Publish the stream records in partition and offset order to a fresh
    topic and read them back from the earliest offset."""
    from tessera.sources.topic import read_topic
    from tessera.streaming.jobs import run_to_parquet
    topic = topic or work_dir(spark, "roundtrip-topic")
    records = table(spark, data_dir, "tweet_stream")
    publish(records, topic, servers, order=["partition", "offset"])
    sink = f"{topic}-readback"
    stream = read_topic(spark, topic, servers, replay=True)
    run_to_parquet(stream.select("key", "value", "timestamp"), sink, f"{sink}-checkpoint")
    return spark.read.parquet(sink).select("key", "value", "timestamp")


def burst_levels_batch(spark: SparkSession, data_dir: str, size: int = 50,
                       major_s: int = 25, minor_s: int = 50) -> DataFrame:
    """Burst grades of every record of the topic table, per partition."""
    records = table(spark, data_dir, "tweet_stream")
    return burst_levels(records, ["partition"], size=size, major_s=major_s,
                        minor_s=minor_s)


def keyword_burst_levels(spark: SparkSession, data_dir: str,
                         keywords=EARTHQUAKE_KEYWORDS) -> DataFrame:
    """Burst grades over the keyword records only."""
    records = table(spark, data_dir, "tweet_stream").filter(contains_any("value", keywords))
    return burst_levels(records, ["partition"])


def keyword_burst_by_user(spark: SparkSession, data_dir: str,
                          keywords=EARTHQUAKE_KEYWORDS, size: int = 50) -> DataFrame:
    """Burst grades of keyword records per topic partition and poster: a
    user's own record rate, to tell one heavy poster from a real burst.
    The user id is field 3 of the record value (null when absent)."""
    records = (table(spark, data_dir, "tweet_stream").filter(contains_any("value", keywords))
               .withColumn("user_id", F.get(F.split(F.col("value"), "\t", -1), 3)))
    return burst_levels(records, ["partition", "user_id"], size=size)


def topic_records(spark: SparkSession, topic: str, servers: str | None = None) -> DataFrame:
    """The records of a topic as a batch table."""
    return read_topic_batch(spark, topic, servers)


# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables registered as views under their names;
# they state what the jobs above return and serve as their tests.

_CTRL = "chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7) || " \
        "chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || " \
        "chr(15) || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || " \
        "chr(22) || chr(23) || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || " \
        "chr(29) || chr(30) || chr(31) || chr(32)"


def _sql_widths(tbl: str) -> str:
    return f"""
    SELECT file, line_no, line,
           CAST(CASE WHEN line = '' THEN 1
                     WHEN rtrim(line, chr(9)) = '' THEN 0
                     ELSE len(string_split(rtrim(line, chr(9)), chr(9))) END AS INTEGER) AS width
    FROM {tbl}"""


def _sql_kept(tbl: str, min_width: int) -> str:
    return f"""
    SELECT w.* FROM ({_sql_widths(tbl)}) w
    JOIN (SELECT file, width AS expected FROM ({_sql_widths(tbl)}) WHERE line_no = 1) f
      ON f.file = w.file
    WHERE w.width = f.expected AND w.width >= {min_width}"""


def _sql_field(i: int, name: str) -> str:
    return f"trim(string_split(line, chr(9))[{i + 1}], {_CTRL}) AS {name}"


UNEVEN_ROWS_REJECTED_SQL = " UNION ALL ".join(f"""
SELECT '{tbl}' AS "table", w.file, w.line_no, w.width, f.expected
FROM ({_sql_widths(tbl)}) w
LEFT JOIN (SELECT file, width AS expected FROM ({_sql_widths(tbl)}) WHERE line_no = 1) f
  ON f.file = w.file
WHERE f.expected IS NULL OR w.width <> f.expected""" for tbl in ("raw_users", "raw_tweets"))

CLEAN_TWEETS_SQL = "SELECT file, line_no, " + ", ".join(
    _sql_field(i, n) for i, n in K.TWEET_FIELDS.items()) + \
    f" FROM ({_sql_kept('raw_tweets', 14)})"

CLEAN_USERS_SQL = "SELECT file, line_no, " + ", ".join(
    _sql_field(i, f"c{i}") for i in K.USER_FIELDS) + f" FROM ({_sql_kept('raw_users', 20)})"

CLEAN_GEO_SQL = "SELECT * FROM (SELECT file, line_no, " + ", ".join(
    _sql_field(i, n) for i, n in K.GEO_FIELDS.items()) + \
    f" FROM ({_sql_kept('raw_tweets', 34)})) WHERE " + " + ".join(
    f"CAST({n} = 'NULL' AS INTEGER)" for n in K.GEO_FIELDS.values()) + " <> 5"

KEYWORD_FILTER_TWEETS_SQL = f"""
SELECT * FROM ({CLEAN_TWEETS_SQL})
WHERE lower(text) LIKE '%terremoto%' OR lower(text) LIKE '%temblor%'
   OR lower(text) LIKE '%sismo%' OR lower(text) LIKE '%quake%'
"""

_LEVEL = ("CASE WHEN span_s <= 25 THEN 'major' WHEN span_s <= 50 THEN 'minor' "
          "ELSE 'none' END")


def _sql_bursts(source: str, keys: str = "partition") -> str:
    return f"""
    SELECT {keys}, "offset", span_s, {_LEVEL} AS level FROM (
      SELECT {keys}, "offset",
             sec - lag(sec, 49) OVER (PARTITION BY {keys} ORDER BY "offset") AS span_s
      FROM (SELECT {keys}, "offset", CAST(trunc(epoch_ms("timestamp") / 1000) AS BIGINT) AS sec
            FROM ({source})))
    WHERE span_s IS NOT NULL"""


BURST_LEVELS_BATCH_SQL = _sql_bursts("SELECT * FROM tweet_stream")

KEYWORD_BURST_LEVELS_SQL = _sql_bursts("""
SELECT * FROM tweet_stream
WHERE lower(value) LIKE '%terremoto%' OR lower(value) LIKE '%temblor%'
   OR lower(value) LIKE '%sismo%' OR lower(value) LIKE '%quake%'""")

KEYWORD_BURST_BY_USER_SQL = _sql_bursts("""
SELECT *, string_split(value, chr(9))[4] AS user_id FROM tweet_stream
WHERE lower(value) LIKE '%terremoto%' OR lower(value) LIKE '%temblor%'
   OR lower(value) LIKE '%sismo%' OR lower(value) LIKE '%quake%'""", "partition, user_id")

KEYWORD_TWEET_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({sql_words('text')}) AS word FROM ({KEYWORD_FILTER_TWEETS_SQL}))
GROUP BY word
"""

TWEET_RECORD_PUBLISH_SQL = f"""
SELECT file, line_no, tweet_id AS key,
       concat_ws(chr(9), {", ".join(K.TWEET_FIELDS.values())}) AS value,
       strptime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp
FROM ({CLEAN_TWEETS_SQL})
WHERE regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""
