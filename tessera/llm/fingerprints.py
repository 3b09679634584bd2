"""One-permutation MinHash fingerprints of texts.

The shingles of a text are hashed once.  The top bits of a hash choose a bin
and every bin keeps its smallest hash.  An empty bin borrows from the first
filled one in a random order of bins that is the same for all texts, which
keeps the estimate unbiased.  Of each bin only the low byte is stored; the
likeness of two fingerprints is corrected for bytes that agree by chance.

Everything runs as Spark column expressions.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import written

#: Bins of a fingerprint, a power of two.
BINS = 128
_BIN_BITS = BINS.bit_length() - 1
#: Words per shingle.
WIDTH = 5
#: Documents that one window holds, about.
BLOCK_ROWS = 2000
#: Ranges of ids that are measured to find blocks of equal size.
RANGES = 200


#: Lenders that an empty bin tries by bit tests before it compares them all.
TRIES = 12


def _constant(value, kind: str) -> Column:
    """A lookup table that the planner folds into the expression."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _lending_order() -> list[list[int]]:
    """For every bin, all bins in the order in which it asks them for a hash."""
    orders = []
    for bin_ in range(BINS):
        order = list(range(BINS))
        random.Random(bin_).shuffle(order)
        orders.append(order)
    return orders


def _bin(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, 64 - _BIN_BITS).cast("int")


def _shift(way: str, value: Column, bits: Column) -> Column:
    """Shift by a column; only the low six bits of ``bits`` count."""
    return F.call_function(f"shift{way}", value, bits)


def _bit_set(bins: Column) -> Column:
    return F.aggregate(bins, F.lit(0).cast("long"),
                       lambda acc, b: acc.bitwiseOR(_shift("left", F.lit(1).cast("long"), b)))


def add_fingerprint(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the fingerprint of ``text_col`` as a hex string.

    Shingles are five words without regard to case; a shorter text is one
    shingle.  Null, empty and blank texts have the empty fingerprint.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c != out_col]
    words = F.array_remove(F.split(F.lower(F.coalesce(text_col, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    df = df.select(*keep, F.transform(words, lambda w: F.xxhash64(w)).alias("__words"))
    grams = F.transform(
        F.slice("__words", 1, F.greatest(F.size("__words") - (WIDTH - 1), F.lit(1))),
        lambda w, i: F.xxhash64(w, *(F.get("__words", i + k) for k in range(1, WIDTH))))
    df = df.select(*keep, F.sort_array(grams).alias("__grams"))
    least = F.filter("__grams", lambda g, i: (i == 0) | (
        _bin(g) != _bin(F.get("__grams", i - 1))))
    df = df.select(*keep, least.alias("__least"))
    df = df.select(*keep, "__least", F.transform("__least", _bin).alias("__bins"))
    # the filled bins as two 64-bit sets, for cheap tests and counts
    df = df.select(*keep, "__least", "__bins",
                   _bit_set(F.filter("__bins", lambda b: b < 64)).alias("__lower"),
                   _bit_set(F.filter("__bins", lambda b: b >= 64)).alias("__upper"))
    orders = _lending_order()
    first = _constant([o[:TRIES] for o in orders], "array<array<int>>")
    ranks = _constant([[o.index(b) * BINS + b for b in range(BINS)] for o in orders],
                      "array<array<int>>")

    def filled(bin_: Column) -> Column:
        return _shift("right", F.when(bin_ < 64, F.col("__lower")).otherwise(F.col("__upper")),
                      bin_).bitwiseAND(F.lit(1).cast("long")) == 1

    def lender(bin_: Column) -> Column:
        best = F.array_min(F.transform("__bins", lambda b: F.get(F.get(ranks, bin_), b))) % BINS
        return F.when(filled(bin_), bin_).when(F.size("__bins") < 20, best).otherwise(
            F.coalesce(F.get(F.filter(F.get(first, bin_), filled), F.lit(0)), best))

    def place(bin_: Column) -> Column:
        """How many filled bins come before this one; the upper ones hold the
        negative hashes, which sort first."""
        below = F.bitwise_not(_shift("left", F.lit(-1).cast("long"), bin_))
        return F.when(bin_ >= 64, F.bit_count(F.col("__upper").bitwiseAND(below))).otherwise(
            F.bit_count("__upper") + F.bit_count(F.col("__lower").bitwiseAND(below)))
    df = df.select(*keep, "__least", "__lower", "__upper",
                   F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lender).alias("__lenders"))
    digits = _constant([f"{i:02x}" for i in range(256)], "array<string>")
    packed = F.array_join(F.transform("__lenders", lambda b: F.get(
        digits, F.get("__least", place(b)).bitwiseAND(F.lit(255)).cast("int"))), "")
    return df.select(*keep, packed.alias(out_col))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of two fingerprint columns, 0 to 1.

    Two empty fingerprints are alike, an empty and a filled one are not.
    """
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substr(
        F.col(a), i * 2 + 1, F.lit(2)) == F.substr(F.col(b), i * 2 + 1, F.lit(2)))) / F.lit(BINS)
    chance = 1 / 256
    corrected = F.greatest(F.lit(0.0), (same - chance) / (1 - chance))
    return F.when(F.col(a) == F.col(b), 1.0).when((F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(
        corrected)


def _blocks_of_ids(docs: DataFrame) -> Column:
    """A number that rises with ``doc_id`` and is equal for about ``BLOCK_ROWS``
    documents.  Null ids come first, in the order of their text hashes."""
    measured = docs.agg(
        F.count("*").alias("n"), F.percentile_approx(
            "doc_id", [i / RANGES for i in range(RANGES + 1)], 10 * RANGES).alias("edges")).first()
    edges = sorted(set(measured.edges or [0]))
    inside = max(1, -(-measured.n // (BLOCK_ROWS * max(1, len(edges) - 1))))
    nulls = max(1, measured.n // BLOCK_ROWS)
    limits = F.lit(edges)
    range_ = F.greatest(F.lit(0), F.size(F.filter(limits, lambda e: e <= F.col("doc_id"))) - 1)
    low, high = F.get(limits, range_), F.get(limits, range_ + 1)
    part = F.floor((F.col("doc_id") - low) / (high - low) * inside)
    part = F.least(F.lit(inside - 1), F.greatest(F.lit(0), F.coalesce(part, F.lit(0))))
    of_null = F.floor((F.col("text_hash") / 2.0 ** 64 + 0.5) * nulls) - (nulls + 1)
    return F.when(F.col("doc_id").isNull(), of_null).otherwise(range_ * inside + part).cast("long")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next row in ascending ``doc_id`` order.

    The last row is followed by the first.  ``docs`` has a numeric ``doc_id`` and
    ``text_hash``, which orders equal ids.  Rows are grouped in blocks of the
    order; each block also gets the first row of the block after it, so no task
    holds more than a block.
    """
    rows = docs.withColumn("block", _blocks_of_ids(docs))
    order = [F.col("doc_id").asc_nulls_first(), F.col("text_hash")]
    first = F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", "text_hash"))
    firsts = rows.groupBy("block").agg(first.alias("f"))
    # one row per block, without texts
    start = F.first("block").over(Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.lag("block").over(Window.orderBy("block"))
    last = F.max("block").over(Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    links = written(firsts.select("block", "f.doc_id", "f.text_hash", F.when(
        F.col("block") == start, last).otherwise(before).alias("to")), "block-starts")
    links = links.select(F.col("block").alias("b"), F.col("doc_id").alias("d"),
                         F.col("text_hash").alias("h"), "to")
    guests = (rows.join(links, (F.col("block") == F.col("b")) & (F.col("text_hash") == F.col("h"))
                        & F.col("doc_id").eqNullSafe(F.col("d")))
              .dropDuplicates(["to"]).withColumn("block", F.col("to")).drop("b", "d", "h", "to"))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    window = Window.partitionBy("block").orderBy("guest", *order)
    for c in columns:
        both = both.withColumn(f"next_{c}", F.lead(c).over(window))
    return both.filter("not guest").drop("guest", "block")
