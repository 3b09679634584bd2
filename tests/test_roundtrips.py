"""Sources and sinks: render tables to text, read them back, compare."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from tessera.plans import films, tweets
from tessera.session import table
from tessera.sources.lines import read_lines
from tessera.sources.topic import publish, read_topic_batch
from tessera.sources.tsv import ROLES_SCHEMA, read_tsv, write_tsv

from .oracle import rows_of_spark


def test_numbered_lines_survive_gzip_and_many_splits(spark, sf01, scratch):
    lines = table(spark, sf01, "corpus_lines")
    root = os.path.join(scratch, f"lines-{uuid.uuid4().hex[:8]}")
    names = sorted(r[0] for r in lines.select("file").distinct().collect())
    for compressed, chosen in ((False, names[::2]), (True, names[1::2])):
        (lines.filter(F.col("file").isin(chosen)).repartition("file")
         .sortWithinPartitions("file", "line_no").select("file", F.col("line").alias("value"))
         .write.mode("append").option("compression", "gzip" if compressed else "none")
         .partitionBy("file").text(root))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_lines(spark, root)
        assert back.rdd.getNumPartitions() > len(names)
        assert rows_of_spark(back) == rows_of_spark(lines)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_plain_files_take_their_base_names(spark, scratch):
    path = os.path.join(scratch, f"plain-{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    with open(os.path.join(path, "one.txt"), "w", encoding="utf-8") as fh:
        fh.write("a\n\nc  \n")
    rows = sorted(tuple(r) for r in read_lines(spark, path).collect())
    assert rows == [("one.txt", 1, "a"), ("one.txt", 2, ""), ("one.txt", 3, "c  ")]


def test_roles_tsv_roundtrip_gzip(spark, sf01, scratch):
    roles = table(spark, sf01, "film_roles")
    path = os.path.join(scratch, f"roles-{uuid.uuid4().hex[:8]}")
    write_tsv(roles, path, ROLES_SCHEMA, gzip=True)
    assert any(f.endswith(".gz") for f in os.listdir(path))
    assert rows_of_spark(read_tsv(spark, path, ROLES_SCHEMA)) == rows_of_spark(roles)


def test_ratings_roundtrip(spark, sf01):
    assert rows_of_spark(films.ratings_tsv_roundtrip(spark, sf01)) == \
        rows_of_spark(table(spark, sf01, "film_ratings"))


def test_topic_roundtrip_keeps_records(spark, sf01):
    src = table(spark, sf01, "tweet_stream").select("key", "value", "timestamp")
    assert rows_of_spark(tweets.topic_roundtrip(spark, sf01)) == rows_of_spark(src)


def test_published_records_keep_file_order(spark, sf01, scratch):
    topic = os.path.join(scratch, f"pub-{uuid.uuid4().hex[:8]}")
    records = tweets.tweet_record_publish(spark, sf01, topic=topic)
    back = read_topic_batch(spark, topic)
    expected = [r.key for r in records.orderBy("file", "line_no").collect()]
    assert [r.key for r in back.orderBy("offset").collect()] == expected
    assert back.select("partition").distinct().count() == 1


def test_publish_assigns_dense_offsets(spark, scratch):
    topic = os.path.join(scratch, f"pub-{uuid.uuid4().hex[:8]}")
    df = spark.createDataFrame([("b", "2", None), ("a", "1", None), ("c", "3", None)],
                               "key string, value string, timestamp timestamp")
    publish(df, topic, order=["value"])
    assert [(r.key, r.offset) for r in read_topic_batch(spark, topic).orderBy("offset")
            .collect()] == [("a", 0), ("b", 1), ("c", 2)]
