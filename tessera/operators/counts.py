"""Counting, merging and ranking of keys.

Counts are ``groupBy(key).count()``: Spark aggregates partially inside each
task before the shuffle, so a key holding a third of all rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.sequence import rank_within, top_k


def count_keys(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """One row per distinct ``key`` with ``count`` (a BIGINT)."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return out.withColumnRenamed(key, out_key) if out_key else out


def key_stats(df: DataFrame, key: str) -> DataFrame:
    """One row: ``n_total`` occurrences and exact ``n_unique`` keys."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("__c"))
    return per_key.agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("long").alias("n_total"),
                       F.count(F.lit(1)).cast("long").alias("n_unique"))


def merge_counts(*tables: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """Add count tables by key, skipping null keys and null counts."""
    if not tables:
        raise ValueError("at least one table is needed")
    union = tables[0].select(key, count)
    for t in tables[1:]:
        union = union.unionByName(t.select(key, count))
    return (union.filter(F.col(key).isNotNull() & F.col(count).isNotNull())
            .groupBy(key).agg(F.sum(count).cast("long").alias(count)))


def count_order(key: str, count: str = "count", ascending: bool = False,
                ties: str = "asc") -> list[Column]:
    """Sort order by count (descending by default), ties broken by key."""
    c = F.col(count).asc() if ascending else F.col(count).desc()
    k = F.col(key).asc() if ties == "asc" else F.col(key).desc()
    return [c, k]


def rank_counts(counts: DataFrame, key: str, k: int | None = None, count: str = "count",
                ascending: bool = False, ties: str = "asc",
                rank_col: str = "rank") -> DataFrame:
    """Rank a count table by count then key; ``k`` keeps the top ``k``.

    ``k`` None ranks every key with a distributed global rank; a finite ``k``
    is a bounded top-k (each task keeps only ``k`` candidates).
    """
    order = count_order(key, count, ascending, ties)
    if k is None:
        return rank_within(counts, order, rank_col)
    return top_k(counts, order, k, rank_col)


def with_totals(ranked: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row totals table to every row, as scalar
    subqueries (no join)."""
    return ranked.select("*", *[totals.select(c).scalar().alias(c) for c in totals.columns])
