"""Structured Streaming jobs over message topics.

* :func:`keyword_matches` — stateless routing of records that mention a
  keyword (filter only; each record once).
* :func:`detect_bursts` — count-based burst grading.  Every micro-batch is graded
  like a table, together with the last ``size - 1`` records of each sequence, so one
  sequence is spread over many tasks.  Those last records are stored per batch and
  survive restarts.
* :func:`keyword_rates` — distinct records per keyword and stretch of event time.
* :func:`running_word_count` — a streaming aggregation of letter words.

Sinks append to Parquet folders with checkpoints, so a restart neither loses
nor repeats output (the file sink commits each batch exactly once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import EARTHQUAKE_KEYWORDS, contains_any, letter_words
from tessera.operators.bursts import BURST_SIZE, MAJOR_SECONDS, MINOR_SECONDS, burst_levels
from tessera.operators.sequence import join_null_safe
from tessera.sources.topic import kafka_records


def keyword_matches(stream: DataFrame, keywords=EARTHQUAKE_KEYWORDS,
                    col: str = "value") -> DataFrame:
    """Records whose lower-cased ``col`` contains any keyword, unchanged."""
    return stream.filter(contains_any(col, keywords))


def detect_bursts(stream: DataFrame, sink: str, checkpoint: str, keys=("partition",),
                  size: int = BURST_SIZE, major_s: int = MAJOR_SECONDS,
                  minor_s: int = MINOR_SECONDS, keep=()) -> None:
    """Grade every record from the ``size``-th of its sequence on, until the source is drained.

    A sequence is one value of ``keys`` in offset order.  Writes ``keys..., offset, span_s,
    level, keep..., pos`` (the 0-based place in the sequence) to ``sink``, a folder per
    batch that a retried batch overwrites.  The last records of every sequence are kept
    for the life of the query, so no late record is lost.
    """
    if size < 2:
        raise ValueError("size must be at least 2")
    keys, keep = list(keys), list(keep)
    rows = stream.select(*keys, "offset", "timestamp", *[c for c in keep if c != "timestamp"])

    def grade(batch: DataFrame, batch_id: int):
        batch = batch.withColumn("skipped", F.lit(0).cast("long"))
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.schema(batch.schema).parquet(
                f"{checkpoint}/last-records/{batch_id - 1}"))
        batch = batch.persist()
        lengths = batch.groupBy(*keys).agg(F.max("skipped").alias("before"),
                                           F.count(F.lit(1)).alias("length"))
        graded = join_null_safe(
            burst_levels(batch, keys, size=size, major_s=major_s, minor_s=minor_s, keep=keep,
                         place_col="pos"), lengths, keys)
        (graded.withColumn("pos", F.col("pos") + F.col("before")).drop("before", "length")
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
        newest = Window.partitionBy(*keys).orderBy(F.desc("offset"))
        last = batch.withColumn("nth", F.row_number().over(newest)).filter(F.col("nth") < size)
        skipped = F.col("before") + F.greatest(F.col("length") - (size - 1), F.lit(0))
        (join_null_safe(last, lengths, keys).withColumn("skipped", skipped).select(*batch.columns)
         .write.mode("overwrite").parquet(f"{checkpoint}/last-records/{batch_id}"))
        batch.unpersist()

    (rows.writeStream.foreachBatch(grade).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def keyword_rates(stream: DataFrame, keywords=EARTHQUAKE_KEYWORDS, minutes: int = 5) -> DataFrame:
    """Streaming ``window_start, keyword, count`` of distinct keys among matching records.

    A record counts in the stretch of ``minutes`` that holds its event time, under each
    keyword that its lower-cased value contains.  The keys seen stay in the state, so
    resent records count once and late ones are never dropped.
    """
    found = F.filter(F.array(*[F.lit(k) for k in keywords]),
                     lambda k: F.contains(F.lower(F.col("value")), k))
    start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / (60 * minutes)) * 60 * minutes)
    matches = stream.select(start.alias("window_start"), F.explode(found).alias("keyword"), "key")
    return (matches.dropDuplicates().groupBy("window_start", "keyword")
            .agg(F.count(F.lit(1)).alias("count")))


def stream_user(value_col: str = "value"):
    """User id field (0-based field 3) of a cleaned tweet value, null if absent."""
    return F.get(F.split(F.col(value_col), "\t", -1), 3)


def stream_lang(value_col: str = "value"):
    """Language field (0-based field 5) of a cleaned tweet value, null if absent."""
    return F.get(F.split(F.col(value_col), "\t", -1), 5)


def running_word_count(stream: DataFrame, text_field: int = 6,
                       value_col: str = "value") -> DataFrame:
    """Streaming ``word, count`` over the letter words of a value field."""
    text = F.get(F.split(F.col(value_col), "\t", -1), text_field)
    words = stream.select(F.explode(letter_words(text)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_to_parquet(stream: DataFrame, sink: str, checkpoint: str,
                   available_now: bool = True, trigger_seconds: int | None = None):
    """Append a stream to a Parquet folder; with ``available_now`` run until
    the source is drained, then stop."""
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def print_rows(rows) -> None:
    """Print every row of a task to its output, fields separated by tabs."""
    for row in rows:
        print(*row, sep="\t", flush=True)


def run_to_console(stream: DataFrame, checkpoint: str, available_now: bool = True):
    """Print all rows of a stream as batches arrive, each task its own."""
    writer = (stream.writeStream.foreachBatch(
        lambda batch, _: batch.foreachPartition(print_rows))
        .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_counts_to_parquet(counts: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = True):
    """Keep a streaming count in its checkpointed state and write every
    batch's changed counts to ``sink/batch_id=<id>``.

    A retried batch overwrites its own folder, so a lost executor or a
    restart cannot duplicate rows.  :func:`latest_counts` reads the newest
    count per key back.
    """
    def append(batch: DataFrame, batch_id: int):
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_counts(rows: DataFrame, *keys: str, count: str = "count") -> DataFrame:
    """Newest count per key of the rows written by :func:`run_counts_to_parquet`."""
    return rows.groupBy(*keys).agg(F.max_by(count, "batch_id").cast("long").alias(count))


def run_to_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                 available_now: bool = True):
    """Send ``key, value, timestamp`` records to a Kafka topic as they arrive.

    The event time travels in a header, where ``read_topic`` finds it again.
    """
    writer = (kafka_records(stream).writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", topic)
              .option("includeHeaders", "true").option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
