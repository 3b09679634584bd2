"""Approximate counting with stated error bounds.

Both sketches are Spark's own aggregates: every task fills a small sketch, and
only the sketches are shuffled and merged.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation of the distinct-count sketch.  The stated
#: error bound is five of these, a margin well past any observed deviation.
DISTINCT_RSD = 0.01
#: Most items that a frequent-item sketch can track.
MAX_TRACKED = 1_000_000


def approx_distinct(df: DataFrame, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: exact ``n_total`` rows and ``n_unique_approx`` distinct values."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("n_total"),
                  F.approx_count_distinct(col, rsd).cast("long").alias("n_unique_approx"))


def frequent_items(df: DataFrame, col: str, phi: float) -> DataFrame:
    """Items whose frequency may reach ``phi`` of all ``N`` non-null ones.

    Returns ``item, count_approx``: every item with a true count of at least
    ``phi * N``, no item below ``phi * N / 2``, each estimate within
    ``phi * N / 2`` of the truth.
    """
    # a sketch with room for s items errs by at most 3.5 * N / s and tracks
    # three quarters of s; this size keeps the error below phi * N / 4
    tracked = math.ceil(0.75 * 14 / phi) if 0 < phi < 1 else 0
    if not 0 < tracked <= MAX_TRACKED:
        raise ValueError("phi must lie between 0.0000105 and 1")
    # no more than 2 / phi items can reach half of phi
    top = f"approx_top_k(item, {math.ceil(2 / phi)}, {tracked})"
    found = (df.select(F.col(col).cast("string").alias("item")).filter("item IS NOT NULL")
             .agg(F.count("item").alias("n"), F.expr(top).alias("top"))
             .select("n", F.explode("top").alias("t")))
    return found.filter(F.col("t.count") >= 0.75 * phi * F.col("n")).select(
        "t.item", F.col("t.count").alias("count_approx"))
