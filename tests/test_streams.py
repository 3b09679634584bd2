"""Streams equal their batch twins, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import functools
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import EARTHQUAKE_KEYWORDS, contains_any, letter_words
from tessera.operators.bursts import burst_levels
from tessera.plans import streams as P
from tessera.plans import tweets as B
from tessera.session import table
from tessera.sources.topic import in_sending_order, kafka_records, read_topic
from tessera.streaming.jobs import stream_lang

from .conftest import data_root
from .oracle import assert_same, duck, rows_of_spark


def write_chunks(records, topic, lo, hi, chunks):
    """Append offset ranges of the records as one file each, in arrival order."""
    width = (hi - lo) // chunks + 1
    for i in range(chunks):
        part = records.filter((F.col("offset") >= lo + i * width) &
                              (F.col("offset") < min(hi, lo + (i + 1) * width)))
        part.coalesce(1).write.mode("append").parquet(topic)


@pytest.fixture(scope="module")
def staged(spark, sf01, scratch):
    records = table(spark, sf01, "tweet_stream")
    top = records.agg(F.max("offset")).first()[0] + 1
    return records, top


def run_twice(spark, scratch, records, top, job):
    """Run a stream job on the first half, stop, add the rest, resume."""
    topic = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
    out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
    write_chunks(records, topic, 0, top // 2, 2)
    job(spark, topic, out_dir=out, max_files_per_trigger=1)
    write_chunks(records, topic, top // 2, top, 2)
    return job(spark, topic, out_dir=out, max_files_per_trigger=1)


def test_burst_stream_equals_batch(spark, scratch, staged):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.burst_alert_stream)
    assert rows_of_spark(got) == rows_of_spark(burst_levels(records, ["partition"]))


def test_keyword_burst_flow_equals_batch(spark, scratch, staged):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.tweet_burst_flow)
    kept = records.filter(contains_any("value", EARTHQUAKE_KEYWORDS))
    assert rows_of_spark(got) == rows_of_spark(burst_levels(kept, ["partition"]))


def test_keyed_bursts_equal_batch(spark, scratch, staged):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.keyed_burst_stream)
    keyed = records.withColumn("lang", stream_lang())
    want = burst_levels(keyed, ["partition", "lang"]).select(
        "partition", "offset", "lang", "span_s", "level")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_user_bursts_equal_batch(spark, scratch, staged, sf01):
    records, top = staged
    job = functools.partial(P.keyword_user_burst_stream, size=5)
    got = run_twice(spark, scratch, records, top, job)
    want = B.keyword_burst_by_user(spark, sf01, size=5)
    assert rows_of_spark(want) and rows_of_spark(got) == rows_of_spark(want)


def test_idle_poster_keeps_its_state(spark, scratch):
    # made-up records: u1 posts three times, then u2 posts two hours later
    # (two arrivals), then u1 comes back
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    t2 = t0 + dt.timedelta(hours=2)
    arrivals = [[(0, "u1", t0), (1, "u1", t0), (2, "u1", t0)],
                [(3, "u2", t2), (4, "u2", t2)], [(5, "u2", t2)],
                [(6, "u1", t2), (7, "u1", t2), (8, "u1", t2)]]

    def run():
        topic = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
        out = os.path.join(scratch, f"out-{uuid.uuid4().hex[:8]}")
        for chunk in arrivals:
            rows = [(str(o), f"{t}\t{t}\t{o}\t{u}\tTWEET\tes\tsismo\t0", "tweets",
                     0, o, t) for o, u, t in chunk]
            spark.createDataFrame(rows, "key string, value string, topic string, "
                                  "partition int, offset long, timestamp timestamp"
                                  ).coalesce(1).write.mode("append").parquet(topic)
        got = P.keyword_user_burst_stream(spark, topic, out_dir=out, size=3,
                                          max_files_per_trigger=1)
        return sorted(r.offset for r in got.collect())

    assert run() == [2, 5, 6, 7, 8]


def test_keyword_route_has_no_loss_or_repeat(spark, scratch, staged):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.keyword_route_stream)
    want = records.filter(contains_any("value", EARTHQUAKE_KEYWORDS)).select(
        *P.RECORD_COLS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_stream_word_count_equals_batch(spark, scratch, staged):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.stream_word_count)
    text = F.get(F.split("value", "\t", -1), 6)
    want = (records.select(F.explode(letter_words(text)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_keyword_rates_equal_sql_across_a_restart(spark, scratch, staged, sf01):
    records, top = staged
    got = run_twice(spark, scratch, records, top, P.keyword_rate_stream)
    assert_same(got, duck(sf01), P.KEYWORD_RATE_SQL)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_alert_flow_equals_sql_and_can_run_again(spark, scratch, data):
    path = os.path.join(data_root(), data)
    out = os.path.join(scratch, f"flow-{uuid.uuid4().hex[:8]}")
    assert_same(P.tweet_dump_alert_flow(spark, path, out), duck(path), P.TWEET_DUMP_ALERT_SQL)
    assert_same(P.tweet_dump_alert_flow(spark, path, out), duck(path), P.TWEET_DUMP_ALERT_SQL)


def test_places_run_on_across_batches(spark, scratch, staged):
    records, top = staged

    def job(spark, topic, out_dir, max_files_per_trigger):
        stream = read_topic(spark, topic, max_files_per_trigger=max_files_per_trigger)
        return P._bursts(spark, stream, ["partition"], out_dir, "places", keep=["key"])

    got = run_twice(spark, scratch, records, top, job)
    want = burst_levels(records, keep=["key"], place_col="pos")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_kafka_records_are_sent_in_order_to_their_partition(spark):
    # made-up records
    rows = spark.range(1000).select(F.col("id").cast("string").alias("key"), F.lit("v").alias("value"),
                                    F.current_timestamp().alias("timestamp"), (-F.col("id")).alias("n"))
    sent = kafka_records(in_sending_order(rows, ["n"], 3))
    assert sent.rdd.getNumPartitions() == 1 and sent.columns[:3] == ["key", "value", "partition"]
    assert [int(r.key) for r in sent.collect()] == list(range(999, -1, -1))
    assert sent.select("partition").distinct().first()[0] == 3


def test_replay_delivers_history_again(spark, scratch, staged):
    records, top = staged
    topic = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
    write_chunks(records, topic, 0, top, 3)
    got = P.keyword_stream_replay(spark, topic, os.path.join(scratch, uuid.uuid4().hex))
    want = records.filter(contains_any("value", EARTHQUAKE_KEYWORDS)).select(*P.RECORD_COLS)
    assert rows_of_spark(got) == rows_of_spark(want)


def test_empty_topic_gives_empty_results(spark, scratch, staged):
    records, _ = staged
    topic = os.path.join(scratch, f"topic-{uuid.uuid4().hex[:8]}")
    records.limit(0).write.parquet(topic)
    for job in (P.keyword_route_stream, P.burst_alert_stream, P.stream_word_count,
                P.keyword_console_stream):
        assert job(spark, topic).count() == 0
