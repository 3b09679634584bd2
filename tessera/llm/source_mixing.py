"""Mix the sources of a corpus to target weights by Poisson replication.

Every source gets a mean repetition rate that brings it to its target share of
the mix.  A document's number of copies is the Poisson quantile of a number
that a hash of the document fixes, so a run can be repeated and no state is
shared.  The copies are then dealt over the whole output in hash order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written

#: Without target weights, a source weighs as much as its size to this power.
SMOOTHING = 0.5


def _poisson_steps(rate):
    """Cumulative Poisson probabilities of 0, 1, 2, ... for a mean ``rate``,
    far enough that the rest is below the precision of a double."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 24).cast("int")
    zero = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"),
                    F.array(F.exp(-rate)).alias("steps"))

    def add(acc, k):
        log_p = acc["log_p"] + F.log(rate / k)
        total = acc["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"),
                        F.concat(acc["steps"], F.array(total)).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), zero, add,
                                        lambda acc: acc["steps"])).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None,
                     size: float = 1.0) -> DataFrame:
    """Mean copies per document that bring every source to its target share.

    ``targets`` has ``source, weight``; a source that it does not list gets
    none.  Without it, weights are the document counts to the power of
    ``SMOOTHING``, which lifts small sources.  The mix has about ``size`` times
    as many documents as the input.  Null is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    if targets is None:
        counts = counts.withColumn("weight", F.pow("n", F.lit(SMOOTHING)))
    else:
        wanted = targets.groupBy(F.col("source").alias("s")).agg(F.sum("weight").alias("weight"))
        counts = counts.join(wanted, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    counts = written(counts.select("source", "n", F.greatest(
        F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight")), "sources")
    sums = counts.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(float(sums.weight or 1.0))
    return counts.select("source", (share * float(size * (sums.n or 0)) / F.col("n")).alias("rate"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat every document so that its source reaches its target share.

    Keeps all columns of ``docs`` and adds ``copy`` (1, 2, ...), replacing a
    column of that name.  Equal documents (``doc_id`` and ``text``) have equal
    numbers of copies.  The rows come in hash order, a global shuffle.
    """
    rates = repetition_rates(docs, targets, size)
    steps = written(rates.select(F.col("source").alias("__source"),
                                 _poisson_steps(F.col("rate")).alias("__steps")), "rates")
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    chance = F.shiftrightunsigned(key, 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("__steps", lambda step: F.col("__chance") >= step))
    return (docs.drop("copy").withColumn("__chance", chance)
            .join(steps, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copies", copies).filter("__copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .withColumn("__place", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
            .drop("__source", "__steps", "__chance", "__copies")
            .repartition("__place").sortWithinPartitions("__place").drop("__place"))
