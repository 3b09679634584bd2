"""Order-dependent operators that scale: prefix sums, shifts, fill-forward
and global ranks.

A window partitioned by a file (or a topic partition) would put a whole file
into one task, and one file may hold a third of all rows.  These helpers split
every ordered sequence into fixed-size blocks of its sequence number, solve
the problem inside each block with a bounded window, and stitch the blocks
together through a small per-block table (one row per block, so its size is
the data size divided by the block size).

``seq`` columns must be integers that are unique within their sequence
(``line_no``, a topic ``offset``); block sizes are then bounded by
construction whatever the gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

#: Rows per block for prefix sums and fill-forward (bounds one window).
DEFAULT_BLOCK = 1 << 18
#: Rows per bucket for shifted values; must be at least the shift distance.
DEFAULT_BUCKET = 1 << 16
#: Places of rows in files and topics, which every row has.
NEVER_NULL = frozenset({"file", "line_no", "partition", "offset", "__blk"})


def _cols(cols) -> list[str]:
    if cols is None:
        return []
    if isinstance(cols, str):
        return [cols]
    return list(cols)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; keeps the left keys.

    Keys in ``NEVER_NULL`` are compared plainly, so a window over the same keys
    needs no other shuffle.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("a join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k] == renamed[f"__r_{k}"] if k in NEVER_NULL
            else left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def running_offsets(df: DataFrame, value_col: str, out_col: str, seq_col: str,
                    part_cols=(), chain_col: str | None = None,
                    block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all earlier rows.

    Rows form one sequence per ``part_cols`` value, ordered by ``seq_col``.
    With ``chain_col`` (for example a file name) the sequences of each
    ``chain_col`` value are concatenated in ascending ``chain_col`` order, so
    a corpus of files becomes one stream.

    Plan: block totals (partial aggregation) -> per-chain and per-block offsets
    over the small block table -> join back -> window inside each block.
    """
    part = _cols(part_cols)
    chain = _cols(chain_col)
    blk = F.floor(F.col(seq_col) / F.lit(block)).cast("long")
    rows = df.withColumn("__blk", blk)
    totals = (rows.groupBy(*part, *chain, "__blk")
              .agg(F.sum(value_col).cast("long").alias("__bt")))
    before = Window.partitionBy(*part, *chain).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = totals.withColumn("__bo", F.coalesce(F.sum("__bt").over(before), F.lit(0)))
    if chain:
        chains = totals.groupBy(*part, *chain).agg(F.sum("__bt").alias("__ct"))
        # one row per chain value (file): a small table
        cw = Window.partitionBy(*part).orderBy(*chain).rowsBetween(
            Window.unboundedPreceding, -1)
        chains = chains.withColumn("__co", F.coalesce(F.sum("__ct").over(cw), F.lit(0)))
        totals = join_null_safe(totals, chains.select(*part, *chain, "__co"),
                                part + chain)
        totals = totals.withColumn("__bo", F.col("__bo") + F.col("__co"))
    rows = join_null_safe(rows, totals.select(*part, *chain, "__blk", "__bo"),
                          part + chain + ["__blk"])
    inside = Window.partitionBy(*part, *chain, "__blk").orderBy(seq_col).rowsBetween(
        Window.unboundedPreceding, -1)
    out = F.col("__bo") + F.coalesce(F.sum(value_col).over(inside), F.lit(0))
    return rows.withColumn(out_col, out.cast("long")).drop("__blk", "__bo")


def dense_index(df: DataFrame, seq_col: str, out_col: str, part_cols=(),
                chain_col: str | None = None, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add a 0-based dense position of every row in its ordered sequence."""
    tmp = df.withColumn("__one", F.lit(1))
    return running_offsets(tmp, "__one", out_col, seq_col, part_cols, chain_col,
                           block).drop("__one")


def lag_within(df: DataFrame, idx_col: str, value_col: str, k: int, out_col: str,
               part_cols=(), bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the row ``k`` places earlier.

    ``idx_col`` is a dense 0-based position per ``part_cols``.  Rows are
    grouped in buckets of ``bucket`` positions; the last ``k`` rows of every
    bucket are copied into the next one so a bounded window sees them.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    bucket = max(bucket, k)
    part = _cols(part_cols)
    b = F.floor(F.col(idx_col) / F.lit(bucket)).cast("long")
    # one pass: every row goes to its bucket, the last k of a bucket also
    # to the next one (a generator, not a union that would re-run the input)
    spill = F.pmod(F.col(idx_col), F.lit(bucket)) >= bucket - k
    targets = F.when(spill, F.array(F.struct(b.alias("b"), F.lit(True).alias("own")),
                                    F.struct((b + 1).alias("b"), F.lit(False).alias("own"))))
    targets = targets.otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("own"))))
    both = df.withColumn("__t", F.explode(targets)).select(
        "*", F.col("__t.b").alias("__b"), F.col("__t.own").alias("__own")).drop("__t")
    w = Window.partitionBy(*part, "__b").orderBy(idx_col)
    return (both.withColumn(out_col, F.lag(value_col, k).over(w))
            .filter("__own").drop("__b", "__own"))


def leads_within(df: DataFrame, idx_col: str, value_col: str, n: int,
                 out_cols: Sequence[str], part_cols=(),
                 bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``out_cols[j-1]``: ``value_col`` of the row ``j`` places later.

    The mirror of :func:`lag_within`: the first ``n`` rows of every bucket
    are copied into the previous bucket.
    """
    if n < 1:
        return df
    bucket = max(bucket, n)
    part = _cols(part_cols)
    b = F.floor(F.col(idx_col) / F.lit(bucket)).cast("long")
    spill = (F.pmod(F.col(idx_col), F.lit(bucket)) < n) & (b > 0)
    targets = F.when(spill, F.array(F.struct(b.alias("b"), F.lit(True).alias("own")),
                                    F.struct((b - 1).alias("b"), F.lit(False).alias("own"))))
    targets = targets.otherwise(F.array(F.struct(b.alias("b"), F.lit(True).alias("own"))))
    both = df.withColumn("__t", F.explode(targets)).select(
        "*", F.col("__t.b").alias("__b"), F.col("__t.own").alias("__own")).drop("__t")
    w = Window.partitionBy(*part, "__b").orderBy(idx_col)
    for j, name in enumerate(out_cols, start=1):
        both = both.withColumn(name, F.lead(value_col, j).over(w))
    return both.filter("__own").drop("__b", "__own")


def fill_forward(df: DataFrame, value_col: str, out_col: str, seq_col: str,
                 part_cols=(), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` at or before each row.

    Use a struct with null fields as a value to make a row reset the carried
    value (it is non-null, so it is carried, but it holds nothing).
    """
    part = _cols(part_cols)
    rows = df.withColumn("__blk", F.floor(F.col(seq_col) / F.lit(block)).cast("long"))
    w_in = Window.partitionBy(*part, "__blk").orderBy(seq_col).rowsBetween(
        Window.unboundedPreceding, 0)
    rows = rows.withColumn("__in", F.last(value_col, ignorenulls=True).over(w_in))
    # one row per block: its last value (null when it holds none), then the
    # carry from the nearest earlier block that has a value
    seq_of_value = F.when(F.col(value_col).isNotNull(), F.col(seq_col))
    blocks = (rows.groupBy(*part, "__blk")
              .agg(F.max_by(F.col(value_col), seq_of_value).alias("__bl")))
    carry_w = Window.partitionBy(*part).orderBy("__blk").rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = blocks.select(*part, "__blk", F.last("__bl", ignorenulls=True)
                           .over(carry_w).alias("__carry"))
    rows = join_null_safe(rows, blocks, part + ["__blk"], "left")
    return (rows.withColumn(out_col, F.coalesce(F.col("__in"), F.col("__carry")))
            .drop("__blk", "__in", "__carry"))


def global_positions(df: DataFrame, order: Sequence[Column], out_col: str) -> DataFrame:
    """Add a 0-based position of every row in the total order ``order``.

    The rows are range-partitioned and sorted, each row takes its index inside
    its sorted partition, and a one-row-per-partition table of counts gives
    each partition's start.  The sorted, indexed rows are checkpointed to the
    shared checkpoint folder so both passes see the same partitioning (and a
    lost executor cannot change it).  Ties should be broken inside ``order``
    so that no single key forces a huge range partition.
    """
    order = list(order)
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("long"), 33)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition: the number of partitions bounds this table
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("__start", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    out = ranged.join(F.broadcast(starts.select("__pid", "__start")), "__pid")
    return (out.withColumn(out_col, (F.col("__start") + local).cast("long"))
            .drop("__pid", "__mid", "__start"))


def rank_within(df: DataFrame, order: Sequence[Column], out_col: str,
                part_cols=()) -> DataFrame:
    """Add a 1-based rank (no gaps, no repeats) inside each ``part_cols`` group.

    Built on :func:`global_positions` over ``part_cols`` followed by
    ``order``; a group's first position comes from a per-group minimum.
    """
    part = _cols(part_cols)
    pos = global_positions(df, [F.col(c).asc_nulls_first() for c in part] + list(order),
                           "__gpos")
    if not part:
        return pos.withColumn(out_col, F.col("__gpos") + 1).drop("__gpos")
    firsts = pos.groupBy(*part).agg(F.min("__gpos").alias("__first"))
    pos = join_null_safe(pos, firsts, part)
    return (pos.withColumn(out_col, F.col("__gpos") - F.col("__first") + 1)
            .drop("__gpos", "__first"))


def top_k(df: DataFrame, order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``k`` None keeps all rows (ranked with :func:`rank_within`), 0 keeps none,
    a negative ``k`` is an error.  A finite ``k`` plans as a bounded
    ``TakeOrderedAndProject``: each task keeps only its best ``k`` rows.
    """
    if k is None:
        return rank_within(df, order, rank_col)
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    # at most k rows remain, so an unpartitioned window is cheap here
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
