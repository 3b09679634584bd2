"""Count-based burst grading over ordered record sequences (batch form).

For every record with at least ``size - 1`` earlier records in its sequence,
``span_s`` is its whole epoch second minus that of the record ``size - 1``
places earlier; ``level`` is ``major`` when ``span_s <= major_s`` (negative
spans included), ``minor`` when ``<= minor_s``, otherwise ``none``.

A sequence is one topic partition (optionally split further by ``keys``) in
offset order.  One partition may hold a third of the stream, so positions come
from a blocked prefix count and the shifted second from overlapping buckets
(:mod:`tessera.operators.sequence`), not from a window over the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sequence import DEFAULT_BLOCK, DEFAULT_BUCKET, dense_index, lag_within

BURST_SIZE = 50
MAJOR_SECONDS = 25
MINOR_SECONDS = 50


def epoch_second(ts) -> Column:
    """Epoch milliseconds divided by 1000, truncated like integer division."""
    c = F.col(ts) if isinstance(ts, str) else ts
    # a cast to long truncates toward zero, as integer division does
    return (F.unix_millis(c) / F.lit(1000)).cast("long")


def level_of(span: Column, major_s: int = MAJOR_SECONDS, minor_s: int = MINOR_SECONDS) -> Column:
    return (F.when(span <= major_s, F.lit("major"))
            .when(span <= minor_s, F.lit("minor"))
            .otherwise(F.lit("none")))


def burst_levels(records: DataFrame, keys=("partition",), order_col: str = "offset",
                 ts_col: str = "timestamp", size: int = BURST_SIZE,
                 major_s: int = MAJOR_SECONDS, minor_s: int = MINOR_SECONDS,
                 block: int = DEFAULT_BLOCK, bucket: int = DEFAULT_BUCKET,
                 keep=(), place_col: str | None = None) -> DataFrame:
    """Grade every record from the ``size``-th on; returns the record's
    ``keys``, ``order_col``, ``span_s`` and ``level``, after them the columns ``keep`` and,
    as ``place_col``, its 0-based place in its sequence."""
    if size < 2:
        raise ValueError("size must be at least 2")
    keys, keep = list(keys), list(keep)
    rows = records.select(*keys, order_col, *keep, epoch_second(ts_col).alias("__sec"))
    rows = dense_index(rows, order_col, "__idx", part_cols=keys, block=block)
    rows = lag_within(rows, "__idx", "__sec", size - 1, "__first", part_cols=keys,
                      bucket=bucket)
    graded = rows.filter(F.col("__first").isNotNull())
    span = (F.col("__sec") - F.col("__first")).cast("long")
    place = [F.col("__idx").alias(place_col)] if place_col else []
    return graded.select(*keys, order_col, span.alias("span_s"),
                         level_of(span, major_s, minor_s).alias("level"), *keep, *place)
