"""Message topics: records of ``key, value, topic, partition, offset, timestamp``.

With ``servers`` these read and write Kafka through Spark's Kafka connector
(``spark-sql-kafka`` must be on the classpath).  Without it, a topic is a
folder of Parquet record files on shared storage, read by Spark's file stream
source in file order; this twin keeps the same record layout and is what the
tests and local runs use.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sequence import global_positions
from tessera.session import checkpoint_root

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


EVENT_TIME = "event_time"


def kafka_records(records: DataFrame) -> DataFrame:
    """``key, value, timestamp`` records in the columns of the Kafka sink, which
    stamps records itself: the event time goes into a header.  A ``partition`` stays."""
    header = F.struct(F.lit(EVENT_TIME).alias("key"),
                      F.unix_micros("timestamp").cast("string").cast("binary").alias("value"))
    target = ["partition"] if "partition" in records.columns else []
    return records.select("key", "value", *target, F.when(
        F.col("timestamp").isNotNull(), F.array(header)).alias("headers"))


def from_kafka(raw: DataFrame) -> DataFrame:
    """Rows of the Kafka source as records, with the event time of their header
    or, without one, the broker's time."""
    sent = F.get(F.filter("headers", lambda h: h["key"] == EVENT_TIME), F.lit(0))["value"]
    time = F.timestamp_micros(sent.cast("string").try_cast("bigint"))
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic",
                      "partition", "offset", F.coalesce(time, "timestamp").alias("timestamp"))


def next_offset(spark: SparkSession, topic: str, partition: int) -> int:
    """The offset after the last one of a file-backed topic's partition."""
    try:
        found = spark.read.schema(RECORD_SCHEMA).parquet(topic)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    last = found.filter(F.col("partition") == partition).agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def read_topic(spark: SparkSession, topic: str, servers: str | None = None,
               replay: bool = False, max_files_per_trigger: int | None = None,
               max_records_per_trigger: int | None = 1_000_000) -> DataFrame:
    """Subscribe to a topic as a stream of string records.

    ``replay`` starts from the earliest offset; pair it with a fresh
    checkpoint folder so earlier progress is not resumed.  For a file-backed
    topic every new checkpoint reads from the start.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest" if replay else "latest"))
        if max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_records_per_trigger))
        return from_kafka(reader.option("includeHeaders", "true").load())
    reader = spark.readStream.schema(RECORD_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(topic)


def read_topic_batch(spark: SparkSession, topic: str, servers: str | None = None) -> DataFrame:
    """The whole current content of a topic as a batch DataFrame."""
    if servers:
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", topic).option("startingOffsets", "earliest")
               .option("includeHeaders", "true").load())
        return from_kafka(raw)
    return spark.read.schema(RECORD_SCHEMA).parquet(topic)


def in_sending_order(records: DataFrame, order: list[str], partition: int) -> DataFrame:
    """The records for one topic partition, in one task that reads sorted runs in turn."""
    checkpoint_root(records.sparkSession)
    ordered = records.withColumn("partition", F.lit(partition).cast("int")).orderBy(*order)
    return ordered.checkpoint().coalesce(1)


def publish(records: DataFrame, topic: str, servers: str | None = None,
            topic_name: str | None = None, order: list[str] | None = None,
            partition: int = 0) -> None:
    """Publish ``key, value, timestamp`` records to one topic partition.

    ``order`` names the columns of ``records`` that give the publishing order
    (default ``key``).  With ``servers`` the event time travels in an
    ``event_time`` header, since the Kafka sink stamps records itself; the records are
    sorted by many tasks and sent by one, since a topic partition keeps the order in
    which a single sender delivers.  In a file-backed topic the records get dense
    offsets in that order, after those of earlier records.
    """
    name = topic_name or topic.rstrip("/").split("/")[-1]
    order = list(order or ["key"])
    if servers:
        (kafka_records(in_sending_order(records, order, partition))
         .write.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("topic", name).option("includeHeaders", "true").save())
        return
    start = next_offset(records.sparkSession, topic, partition)
    fields = ["key", "value", "timestamp"] + [c for c in order
                                              if c not in ("key", "value", "timestamp")]
    positioned = global_positions(records.select(*fields), [F.col(c) for c in order],
                                  "offset")
    out = positioned.select("key", "value", F.lit(name).alias("topic"),
                            F.lit(partition).cast("int").alias("partition"),
                            (F.col("offset") + start).alias("offset"), "timestamp")
    out.write.mode("append").parquet(topic)
