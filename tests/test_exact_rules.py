"""Rules for odd text and records, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions.credits import parse_credit
from tessera.operators import films as M
from tessera.operators import ingest as I
from tessera.operators.cleaning import uneven_rows
from tessera.plans import films, streams
from tessera.sources.lines import read_lines
from tessera.sources.topic import RECORD_SCHEMA, from_kafka, kafka_records, publish
from tessera.sources.tsv import parse_counts
from tessera.streaming.jobs import print_rows

ROLES = ("star string, title string, year int, num string, type string, episode string, "
         "billing int, role string, gender string")


def fresh(scratch) -> str:
    return os.path.join(scratch, uuid.uuid4().hex)


def test_only_newlines_end_lines_and_names_stay_text(spark, scratch):
    folder = os.path.join(fresh(scratch), "file=007")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", newline="") as f:
        f.write("one\rtwo\nthree\r\n")
    rows = read_lines(spark, os.path.dirname(folder)).orderBy("line_no").collect()
    assert [(r.file, r.line_no, r.line) for r in rows] == [
        ("007", 1, "one\rtwo"), ("007", 2, "three\r")]


def test_counts_with_other_characters_are_null(spark):
    lines = spark.createDataFrame([("a\t12",), ("b\t12\r",), ("c\t12\n",), ("d\t-3",)], "line string")
    assert {r.key: r["count"] for r in parse_counts(lines).collect()} == {
        "a": 12, "b": None, "c": None, "d": -3}


def test_year_token_at_the_start(spark):
    texts = ["(1999) x", "(1999) (????) x", "(????) x", "A (1999)", "A (1999) (2001)", "no year"]
    rows = spark.createDataFrame([(t,) for t in texts], "c string").select(parse_credit(F.col("c")).alias("p"))
    got = [r.p and (r.p.title, r.p.year) for r in rows.collect()]
    assert got == [("", 1999), ("", 1999), ("", None), ("A", 1999), ("A (1999)", 2001), None]


def test_blank_star_is_a_star_and_indented_lines_without_one_are_not(spark):
    lines = [("actors-1.list", 1, "\t\t\tLost (1990)"), ("actors-1.list", 2, " \tBlank (1991)"),
             ("actors-1.list", 3, "no tab")]
    rows = I.classify_cast_list(spark.createDataFrame(lines, "file string, line_no long, line string"),
                                skip=0).orderBy("line_no").collect()
    assert [(r.star, r.reason) for r in rows] == [(None, "no star"), ("", None), ("", "no tab")]


def test_list_without_accepted_lines_gives_no_rows(spark, scratch):
    rows = I.classify_cast_list(spark.createDataFrame(
        [("actors-1.list", 1, "nothing")], "file string, line_no long, line string"), skip=0)
    path = fresh(scratch)
    I.write_split(rows, path)
    got = I.read_accepted(spark, rows, path)
    assert got.count() == 0 and "title" in got.columns


def test_mean_of_scores_with_two_decimals(spark):
    rows = [Row(title="S", year=2000, num=None, type="TV_SERIES", episode=e, score=8.25, votes=1)
            for e in ("a", "b")]
    ratings = spark.createDataFrame(rows, "title string, year int, num string, type string, "
                                    "episode string, score double, votes long")
    assert M.series_info(ratings).first().avg_score == 8.25


def test_sorted_costar_counts_keep_odd_titles_apart(spark, scratch):
    def role(star, title, year, num):
        return (star, title, year, num, "THEATRICAL_MOVIE", None, None, None, "MALE")
    rows = [role("a", "", 1, None), role("b", "", 1, None), role("c", None, 1, None),
            role("a", "T", -1, None), role("c", "T", None, None), role("d", "T", -1, "null"),
            role("e", "T", -1, None)]
    folder = fresh(scratch)
    spark.createDataFrame(rows, ROLES).write.parquet(os.path.join(folder, "film_roles.parquet"))
    got = films.costar_count_sorted(spark, folder, fresh(scratch)).collect()
    assert {(r.star_a, r.star_b) for r in got} == {("a", "b"), ("a", "e")}


def test_one_dominant_file_meets_its_width_in_many_tasks(spark):
    lines = spark.range(1, 5001).select(
        F.lit("big").alias("file"), F.col("id").alias("line_no"),
        F.when(F.col("id") % 1000 == 7, "a").otherwise("a\tb").alias("line"))
    assert sorted(r.line_no for r in uneven_rows(lines).collect()) == [7, 1007, 2007, 3007, 4007]


def test_event_time_survives_a_topic(spark):
    at = dt.datetime(2026, 3, 1, 12, 0, 0, 123000)
    sent = kafka_records(spark.createDataFrame([("k", "v", at), ("l", "w", None)],
                                               "key string, value string, timestamp timestamp"))
    raw = sent.select(F.col("key").cast("binary"), F.col("value").cast("binary"), "headers",
                      F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      F.lit(5).cast("long").alias("offset"),
                      F.lit("2030-01-01").cast("timestamp").alias("timestamp"))
    got = {r.key: r.timestamp for r in from_kafka(raw).collect()}
    assert got["k"] == at and got["l"].year == 2030


def test_second_publish_continues_the_offsets(spark, scratch):
    topic = fresh(scratch)
    records = spark.createDataFrame([(str(i), "v", dt.datetime(2026, 3, 1)) for i in range(3)],
                                    "key string, value string, timestamp timestamp")
    publish(records, topic)
    publish(records, topic)
    assert sorted(r.offset for r in spark.read.parquet(topic).collect()) == list(range(6))


def test_replay_starts_over_and_a_damaged_sink_is_an_error(spark, scratch):
    topic, out = fresh(scratch), fresh(scratch)
    rows = [(str(i), "sismo", "t", 0, i, dt.datetime(2026, 3, 1)) for i in range(1500)]
    spark.createDataFrame(rows, RECORD_SCHEMA).write.parquet(topic)
    assert streams.keyword_route_stream(spark, topic, out).count() == 1500
    assert streams.keyword_route_stream(spark, topic, out, replay=True).count() == 1500
    other = fresh(scratch)
    spark.range(3).write.parquet(other)
    with pytest.raises(AnalysisException):
        streams._read_sink(spark, other, RECORD_SCHEMA)


def test_every_row_is_printed(capsys):
    print_rows(Row(a=i, b="x") for i in range(1500))
    assert len(capsys.readouterr().out.splitlines()) == 1500
