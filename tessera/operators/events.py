"""Merge dense stretches of a record sequence into events.

Times count in whole seconds, so records are first summed per second.  All later
steps are joins and sums over seconds: no task sorts or holds the whole sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.bursts import BURST_SIZE, MAJOR_SECONDS, MINOR_SECONDS
from tessera.operators.sequence import fill_forward
from tessera.session import checkpoint_root


def dense_seconds(records: DataFrame, size: int = BURST_SIZE, major_s: int = MAJOR_SECONDS,
                  minor_s: int = MINOR_SECONDS) -> DataFrame:
    """Seconds covered by ``size`` records in a row that span at most ``minor_s``.

    ``records`` has ``second`` (a long).  Returns ``second, event, major``: equal ``event``
    numbers mark stretches that share records; ``major`` tells whether ``size`` records of
    the event span at most ``major_s``.
    """
    checkpoint_root(records.sparkSession)
    per_second = records.groupBy("second").agg(F.count(F.lit(1)).alias("n"))
    # records at most `minor_s` older than each second, itself included
    later = F.explode(F.sequence(F.lit(0), F.lit(minor_s))).alias("age")
    recent = (per_second.select("second", "n", later)
              .groupBy((F.col("second") + F.col("age")).alias("second"))
              .agg(F.sum("n").alias("near"),
                   F.sum(F.when(F.col("age") <= major_s, F.col("n")).otherwise(0)).alias("close")))
    ends = (per_second.select("second").join(recent, "second").filter(F.col("near") >= size)
            .select("second", (F.col("close") >= size).alias("major")).checkpoint())
    # a stretch that ends within `minor_s` of an earlier one shares records with it
    follows = ends.select(F.explode(F.sequence(F.col("second") + 1, F.col("second") + minor_s))
                          .alias("second")).distinct().withColumn("follows", F.lit(True))
    marked = ends.join(follows, "second", "left").withColumn(
        "opens", F.when(F.col("follows").isNull(), F.col("second"))).drop("follows")
    ends = fill_forward(marked, "opens", "event", "second").select("second", "event", "major")
    ends = ends.checkpoint()
    levels = ends.groupBy("event").agg(F.max("major").alias("major"))
    covered = ends.select("event", F.explode(F.sequence(F.col("second") - minor_s, F.col("second")))
                          .alias("second")).distinct()
    return covered.join(levels, "event")


def burst_events(records: DataFrame, size: int = BURST_SIZE, major_s: int = MAJOR_SECONDS,
                 minor_s: int = MINOR_SECONDS) -> DataFrame:
    """One row per event of ``records`` (``second, user_id, country``).

    Returns ``started_at, ended_at, level, tweets, users`` (distinct ids) and ``country``, the
    commonest one (ties: the smallest; null if none is known).
    """
    found = records.join(dense_seconds(records, size, major_s, minor_s), "second")
    # a heavy poster or country is summed before the last grouping
    users = (found.groupBy("event", "major", "user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.min("second").alias("a"), F.max("second").alias("b"))
             .groupBy("event", "major")
             .agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("tweets"),
                  F.count("user_id").alias("users")))
    countries = (found.filter("country is not null").groupBy("event", "country")
                 .agg((-F.count(F.lit(1))).alias("n")).groupBy("event")
                 .agg(F.min(F.struct("n", "country"))["country"].alias("country")))
    return users.join(countries, "event", "left").select(
        F.timestamp_seconds("a").alias("started_at"), F.timestamp_seconds("b").alias("ended_at"),
        F.when(F.col("major"), "major").otherwise("minor").alias("level"), "tweets", "users", "country")
