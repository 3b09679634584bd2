"""Continuous jobs over a message topic.

Each job builds one Structured Streaming query from the topic to a
checkpointed sink, runs it (by default until the topic is drained, with
``availableNow``), and returns the sink's content as a batch DataFrame.  Pass
``servers`` to read Kafka; otherwise ``topic`` is a file-backed topic folder
(:mod:`tessera.sources.topic`).  Re-running a job with the same ``out_dir``
resumes from its checkpoint; ``replay`` starts over from the earliest offset
with fresh progress.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import EARTHQUAKE_KEYWORDS
from tessera.plans.tweets import TWEET_RECORD_PUBLISH_SQL, tweet_records
from tessera.session import work_dir
from tessera.sources.topic import next_offset, publish, read_topic
from tessera.streaming import jobs as S

RECORD_COLS = ("partition", "offset", "key", "value", "timestamp")


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows a sink holds; an empty frame when no batch has written yet."""
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)
    return found.select(*schema.fieldNames())


def _dirs(spark, out_dir, name, replay=False):
    """Sink and checkpoint of a job; a replay gets new ones below ``out_dir``."""
    out_dir = out_dir or work_dir(spark, name)
    if replay:
        out_dir = f"{out_dir}/replay-{uuid.uuid4().hex[:12]}"
    return f"{out_dir}/sink", f"{out_dir}/checkpoint"


def keyword_route_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                         servers: str | None = None, replay: bool = False,
                         keywords=EARTHQUAKE_KEYWORDS,
                         max_files_per_trigger: int | None = None,
                         to_topic: str | None = None) -> DataFrame:
    """Forward every record mentioning a keyword, unchanged (event time
    kept), to an output topic folder; returns the forwarded records.

    With ``servers`` and ``to_topic`` they also go to that Kafka topic, under a
    progress of its own.
    """
    sink, ckpt = _dirs(spark, out_dir, "keyword-route", replay)
    stream = read_topic(spark, topic, servers, replay, max_files_per_trigger)
    matches = S.keyword_matches(stream, keywords).select(*RECORD_COLS)
    S.run_to_parquet(matches, sink, ckpt)
    if servers and to_topic:
        S.run_to_topic(matches, servers, to_topic, f"{ckpt}-topic")
    return _read_sink(spark, sink, matches.schema)


def keyword_stream_replay(spark: SparkSession, topic: str, out_dir: str | None = None,
                          servers: str | None = None, keywords=EARTHQUAKE_KEYWORDS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Route once, stop, then restart from the earliest offset with a fresh
    checkpoint: the second run delivers the whole matched history again."""
    base = out_dir or work_dir(spark, "keyword-replay")
    keyword_route_stream(spark, topic, base, servers, True, keywords,
                         max_files_per_trigger)
    return keyword_route_stream(spark, topic, base, servers, True, keywords,
                                max_files_per_trigger)


def keyword_console_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                           servers: str | None = None, replay: bool = False,
                           keywords=EARTHQUAKE_KEYWORDS, echo: bool = True,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Print matching records as they arrive (``partition, offset, key,
    value``); the printed rows are also kept so they can be returned."""
    sink, ckpt = _dirs(spark, out_dir, "keyword-console", replay)
    stream = read_topic(spark, topic, servers, replay, max_files_per_trigger)
    matches = S.keyword_matches(stream, keywords).select("partition", "offset", "key",
                                                         "value")

    def show_and_keep(batch: DataFrame, batch_id: int):
        if echo:
            batch.foreachPartition(S.print_rows)
        # a retried batch overwrites its own folder instead of adding rows
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (matches.writeStream.foreachBatch(show_and_keep)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    query.awaitTermination()
    return _read_sink(spark, sink, matches.schema)


def _bursts(spark, stream, keys, out_dir, name, size=S.BURST_SIZE, keep=()):
    sink, ckpt = _dirs(spark, out_dir, name)
    S.detect_bursts(stream, sink, ckpt, keys, size=size, keep=keep)
    schema = T.StructType([stream.schema[k] for k in keys]).add("offset", "long").add(
        "span_s", "long").add("level", "string")
    for name in keep:
        schema = schema.add(stream.schema[name])
    return _read_sink(spark, sink, schema.add("pos", "long"))


def burst_alert_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                       servers: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Burst grades per topic partition, kept in checkpointed state."""
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    return _bursts(spark, stream, ["partition"], out_dir, "burst-alert").select(
        "partition", "offset", "span_s", "level")


def tweet_burst_flow(spark: SparkSession, topic: str, out_dir: str | None = None,
                     servers: str | None = None, keywords=EARTHQUAKE_KEYWORDS,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """One query: keep keyword records, grade bursts over the kept ones."""
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    kept = S.keyword_matches(stream, keywords)
    return _bursts(spark, kept, ["partition"], out_dir, "tweet-burst").select(
        "partition", "offset", "span_s", "level")


def keyed_burst_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                       servers: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Burst grades per (partition, language) sequence."""
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    stream = stream.withColumn("lang", S.stream_lang())
    return _bursts(spark, stream, ["partition", "lang"], out_dir, "keyed-burst").select(
        "partition", "offset", "lang", "span_s", "level")


def stream_word_count(spark: SparkSession, topic: str, out_dir: str | None = None,
                      servers: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts of tweet texts, kept in checkpointed state."""
    sink, ckpt = _dirs(spark, out_dir, "stream-words")
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    S.run_counts_to_parquet(S.running_word_count(stream), sink, ckpt)
    schema = T.StructType().add("word", "string").add("count", "long").add("batch_id", "integer")
    return S.latest_counts(_read_sink(spark, sink, schema), "word")


def keyword_user_burst_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                              servers: str | None = None, keywords=EARTHQUAKE_KEYWORDS,
                              size: int = S.BURST_SIZE,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Burst grades of keyword records per (partition, poster), so one heavy
    poster shows up as their own burst.  Every poster keeps a small state for the life
    of the query."""
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    kept = S.keyword_matches(stream, keywords).withColumn("user_id", S.stream_user())
    return _bursts(spark, kept, ["partition", "user_id"], out_dir, "user-burst", size).select(
        "partition", "user_id", "offset", "span_s", "level")


def keyword_rate_stream(spark: SparkSession, topic: str, out_dir: str | None = None,
                        servers: str | None = None, keywords=EARTHQUAKE_KEYWORDS,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Tweets per keyword and five minutes of event time, updated as records arrive."""
    sink, ckpt = _dirs(spark, out_dir, "keyword-rate")
    stream = read_topic(spark, topic, servers, True, max_files_per_trigger)
    S.run_counts_to_parquet(S.keyword_rates(stream, keywords), sink, ckpt)
    schema = (T.StructType().add("window_start", "timestamp").add("keyword", "string")
              .add("count", "long").add("batch_id", "integer"))
    return S.latest_counts(_read_sink(spark, sink, schema), "window_start", "keyword").select(
        "window_start", "keyword", F.col("count").alias("tweets"))


def tweet_dump_alert_flow(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          keywords=EARTHQUAKE_KEYWORDS, size: int = S.BURST_SIZE) -> DataFrame:
    """From a raw tweet dump to burst alerts, through two topics.

    The cleaned tweets are published to a first topic; a stream prints those with a
    keyword and forwards them, with their event times, to a second one; another stream
    grades bursts there.  Every stage can stop and go on with the same ``out_dir``: a
    finished publication is not repeated, and both streams resume from their checkpoints.
    The forwarding sink lists a batch's files only once all are written, and the grading
    stream takes whole batches, so places in the second topic never change.
    """
    out_dir = out_dir or work_dir(spark, "alert-flow")
    first, second = f"{out_dir}/tweets", f"{out_dir}/forwarded"
    records, _ = tweet_records(spark, data_dir)
    if next_offset(spark, first, 0) == 0:
        publish(records, first, order=["file", "line_no"])
    matches = S.keyword_matches(read_topic(spark, first), keywords)
    S.run_to_console(matches.select("key", "value"), f"{out_dir}/console-checkpoint")
    S.run_to_parquet(matches, second, f"{out_dir}/forward-checkpoint")
    graded = _bursts(spark, read_topic(spark, second), ["partition"], f"{out_dir}/alerts", "alerts",
                     size, keep=["key", "timestamp"])
    return graded.select("pos", "key", "timestamp", "span_s", "level")


# ------------------------------------------------------------------ expected-result SQL
# DuckDB statements over the tables registered as views under their names.

KEYWORD_RATE_SQL = """
SELECT to_timestamp(floor(epoch(timestamp) / 300) * 300) AS window_start, keyword,
       count(DISTINCT key) AS tweets
FROM tweet_stream JOIN (SELECT unnest(['terremoto', 'temblor', 'sismo', 'quake']) AS keyword)
  ON contains(lower(value), keyword)
GROUP BY ALL
"""

TWEET_DUMP_ALERT_SQL = f"""
WITH m AS (SELECT *, row_number() OVER (ORDER BY file, line_no) - 1 AS pos FROM ({TWEET_RECORD_PUBLISH_SQL})
           WHERE regexp_matches(lower(value), 'terremoto|temblor|sismo|quake')),
     g AS (SELECT b.pos, b.key, b.timestamp, CAST(epoch(b.timestamp) - epoch(a.timestamp) AS BIGINT) AS span_s
           FROM m a JOIN m b ON b.pos = a.pos + 49)
SELECT *, CASE WHEN span_s <= 25 THEN 'major' WHEN span_s <= 50 THEN 'minor' ELSE 'none' END AS level FROM g
"""
