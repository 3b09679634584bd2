"""Exact Jaccard join of documents on their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  Candidates come from token-combination prefixes:

* All shingles have one global order, rare ones first.  A document's prefix is
  so long that two linked documents must meet in it.
* A rare shingle of a prefix is an index key by itself.  Frequent shingles are
  dealt into classes by hash, and only pairs of one class are keys.  The prefix
  is extended until losing every shingle that a linked document may lack still
  leaves a key.
* Documents that meet under a key are verified on their whole sets.

Before the index is built, documents most of whose shingles occur in no other
set leave: no partner can exist for them.  Equal sets are one node.  Under a
key, documents are first compared with the one whose shingles are the most
widespread, and only those left in different components with each other, so a
large group of near copies costs about one comparison per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.tables import sent_if_small, written
from tessera.llm.words import find_words, mix, shingle_sets, text_slices

#: A shingle in more sets than this is frequent and only indexed in pairs.
FREQUENT = 32
#: Frequent shingles of a prefix per class, about.
CLASS_SIZE = 8
#: 64-bit words of the bit map that stands for a set in quick comparisons.
MAP_WORDS = 32
#: Bytes of text hashed at once, each of which takes about 50 bytes of memory meanwhile.
HASHED_BYTES = 1 << 20
#: Documents under one key that one task compares with the others under it.
TOGETHER = 512


def _set_id(grams: np.ndarray) -> int:
    """Fingerprint of a shingle set; all empty sets share one."""
    return int(mix(np.array([np.sum(mix(grams)) + np.uint64(len(grams))],
                            dtype=np.uint64)).view(np.int64)[0])


def _sets_of(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_slices(texts, HASHED_BYTES):
        yield from shingle_sets(find_words(data, offsets), width)


def _missing(size, percent: int):
    """Shingles of a set of ``size`` that a linked set may lack."""
    return size * (100 - percent) // 100


def _spare(size):
    """Shingles that two linked sets share at least in their first postings."""
    return np.maximum(1, size // 20)


def _mark_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_id(s)) for s in _sets_of(batch.column("text"), width)]
            sizes, ids = zip(*sets) if sets else ((), ())
            yield pa.record_batch([batch.column("doc_id"), batch.column("row_key"),
                                   pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                  ["doc_id", "row_key", "n_shingles", "set_id"])
    return run


def _first_postings(width: int, percent: int):
    """The shingles of each set with the smallest hashes, enough to meet any
    linked set in ``_spare`` of them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), HASHED_BYTES):
                grams, ids = [], []
                for s in shingle_sets(find_words(data, offsets), width):
                    if len(s):
                        first = s[:_missing(len(s), percent) + int(_spare(len(s)))]
                        grams.append(first)
                        ids.append(np.full(len(first), _set_id(s), dtype=np.int64))
                if grams:
                    yield pa.record_batch([pa.array(np.concatenate(grams).view(np.int64)),
                                           pa.array(np.concatenate(ids))], ["gram", "set_id"])
    return run


def _bit_map(grams: np.ndarray) -> np.ndarray:
    """One bit for each value that some shingle's top bits take."""
    bits = np.zeros(64 * MAP_WORDS, dtype=bool)
    bits[(grams >> np.uint64(32)) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def _whole_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text"), HASHED_BYTES):
                sets = list(shingle_sets(find_words(data, offsets), width))
                yield pa.record_batch([pa.array([_set_id(s) for s in sets], pa.int64()),
                                       pa.array([s.view(np.int64) for s in sets],
                                                pa.list_(pa.int64())),
                                       pa.array([_bit_map(s) for s in sets], pa.list_(pa.int64()))],
                                      ["set_id", "grams", "bits"])
    return run


def largest_partner(size: int, shared: int, percent: int) -> int:
    """Shingles that a linked set has at most.

    It cannot hold the ``size - shared`` shingles that no other set has, which
    bounds the intersection, and the union grows with its own size.
    """
    return min(size * 100 // percent, shared * (100 + percent) // percent - size)


def prefix_keys(grams: np.ndarray, freq: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Index keys of one set.

    ``grams`` are its shingles that occur in other sets too, ``freq`` in how
    many; the others stand first in the global order and lead to no one.
    """
    lacking = _missing(size, percent) + 1 - (size - len(grams))
    if size < 3 or 100 * largest_partner(size, len(grams), percent) < percent * size:
        return np.zeros(0, dtype=np.uint64)
    if lacking <= 0:
        return np.zeros(0, dtype=np.uint64)
    order = np.lexsort((grams, freq))
    grams, freq = grams[order], freq[order]
    rare = int(np.searchsorted(freq, FREQUENT, "right"))
    keys = [grams[:min(rare, lacking)]]
    if lacking > rare:
        frequent, lacking = grams[rare:], lacking - rare
        # linked sets differ in size, so both use the classes of the larger one
        for level in {int(size).bit_length(), int(size * 100 // percent).bit_length()}:
            classes = max(1, (1 << (level - 1)) // CLASS_SIZE)
            own = (frequent >> np.uint64(40)) % np.uint64(classes)
            seen: dict[int, list[np.uint64]] = {}
            left, pairs = lacking, []
            for c, gram in zip(own.tolist(), frequent):
                before = seen.setdefault(c, [])
                if before:
                    pairs.extend((g, gram) for g in before)
                    left -= 1
                before.append(gram)
                if not left:
                    break
            if pairs:
                p = np.array(pairs, dtype=np.uint64)
                keys.append(mix(mix(p[:, 0] + np.uint64(level)) + p[:, 1]))
    return np.unique(np.concatenate(keys))


def _keys_of_sets(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {n: batch.column(n) for n in batch.schema.names}
            out: list[tuple] = []
            for i in range(batch.num_rows):
                size = cols["size"][i].as_py()
                grams = cols["grams"][i].values.to_numpy(zero_copy_only=False)
                freq = cols["freq"][i].values.to_numpy(zero_copy_only=False)
                keys = prefix_keys(grams.view(np.uint64), freq, size, percent)
                if len(keys):
                    spread = float(np.log(freq).sum() / size)
                    out.append((keys.view(np.int64), cols["set_id"][i].as_py(), size,
                                largest_partner(size, len(grams), percent), spread))
            if out:
                counts = [len(k) for k, *_ in out]
                yield pa.record_batch(
                    [pa.array(np.concatenate([k for k, *_ in out])),
                     *(pa.array(np.repeat(np.array([o[c] for o in out], dtype=t), counts))
                       for c, t in ((1, np.int64), (2, np.int64), (3, np.int64), (4, np.float64)))],
                    ["key", "set_id", "size", "most", "spread"])
    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("grams").alias("grams_b"))
    shared = F.size(F.array_intersect("grams_a", "grams_b")).cast("long")
    union = F.size("grams_a") + F.size("grams_b") - shared
    return (pairs.join(right, "b").join(left, "a")
            .filter(shared * 100 >= union * percent).select("a", "b"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similarity, directly or in a chain.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest ``doc_id`` of the group), ``row_key`` (a hash of
    ``doc_id`` and ``text``) and ``kept_key``, the ``row_key`` of the row that stands
    for the group: its first by ``doc_id``.  Null and empty
    texts, and texts without words, have no shingles and stay alone.  Rows
    with equal shingles always share a group; a null ``doc_id`` takes part but
    never names a group that has another id.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError("width must be positive and percent in 51..100")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    marked = written(texts.mapInArrow(
        _mark_sets(width), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
        "row_key long, n_shingles long, set_id long"), "marked")
    nodes = (marked.filter("n_shingles > 0").groupBy("set_id")
             .agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("size")))

    postings = texts.mapInArrow(_first_postings(width, percent), "gram long, set_id long")
    alone = (postings.groupBy("gram")
             .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
             .filter("set_id = last").groupBy("set_id").agg(F.count("*").alias("alone")))
    size = F.col("size")
    posted = F.floor(size * (100 - percent) / 100) + F.greatest(F.lit(1), F.floor(size / 20))
    needed = F.greatest(F.lit(1), F.floor(F.ceil(size * percent / 100) / 20))
    likely = written(nodes.join(alone, "set_id", "left")
                     .filter(posted - F.coalesce("alone", F.lit(0)) >= needed)
                     .select("row_key", "size"), "likely")

    found = (texts.join(sent_if_small(likely.select("row_key")), "row_key", "left_semi")
             .groupBy("row_key").agg(F.first("text").alias("text")))
    sets = written(found.mapInArrow(
        _whole_sets(width), "set_id long, grams array<long>, bits array<long>"),
        "sets")
    tokens = sets.select("set_id", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    common = tokens.groupBy("gram").agg(F.count("*").alias("freq")).filter("freq > 1")
    ranked = (tokens.join(common, "gram").groupBy("set_id", "size")
              .agg(F.collect_list(F.struct("gram", "freq")).alias("t"))
              .select("set_id", "size", F.col("t.gram").alias("grams"),
                      F.col("t.freq").alias("freq")))
    keys = written(ranked.mapInArrow(
        _keys_of_sets(percent), "key long, set_id long, size long, most long, spread double"), "keys")

    heads = (keys.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.struct("spread", "set_id", "size", "most")).alias("head"))
        .filter("n > 1").select("key", F.col("head.set_id").alias("a"),
                                F.col("head.size").alias("size_a"),
                                F.col("head.most").alias("most_a")))
    stars = (keys.join(heads, "key").filter(F.col("set_id") != F.col("a"))
             .filter("size <= most_a and size_a <= most")
             .select("a", F.col("set_id").alias("b")).distinct())
    links = written(_verified(stars, sets, percent), "similar")
    groups = connected_components(links)

    # what remains: documents under one key that are still in different groups
    labelled = (keys.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                .select("key", "set_id", "size", "most", F.coalesce("root", "set_id").alias("root")))
    for _ in range(2):  # without those too different from all under their key
        mixed = (labelled.groupBy("key").agg(
            F.min("root").alias("lo"), F.max("root").alias("hi"), F.min("size").alias("smallest"),
            F.max("most").alias("reach"), F.count("*").alias("together"))
            .filter("lo != hi").drop("lo", "hi"))
        labelled = written(labelled.drop("together").join(mixed, "key").filter(
            "most >= smallest and size <= reach").drop("smallest", "reach"), "mixed")
    # the bits are plain columns without nulls, so that the comparison compiles to short code
    maps = [f"bits{i}" for i in range(MAP_WORDS)]
    labelled = labelled.join(sets.select("set_id", *(
        F.coalesce(F.get("bits", F.lit(i)), F.lit(0)).alias(c) for i, c in enumerate(maps))), "set_id")
    # a long list is dealt over several tasks, each of which sees all of its partners
    parts = F.ceil(F.col("together") / TOGETHER)
    others = labelled.select("key", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"),
                             *(F.col(c).alias(f"{c}_b") for c in ("set_id", "size", "most", "root", *maps)))
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("set_id"), parts))
    # a bit set in one map only stands for a shingle that one set lacks
    differ = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}_b"))) for c in maps)
    alike = differ * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent)
    pairs = (labelled.join(others, ["key", "part"])
             .filter("root < root_b and size <= most_b and size_b <= most").filter(alike)
             .select(F.col("set_id").alias("a"), F.col("set_id_b").alias("b")).distinct())
    more = written(_verified(pairs, sets, percent), "similar")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    # the first row of each group names it and stands for it
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    heads = marked.filter("n_shingles > 0").groupBy("set_id").agg(F.min(first).alias("head"))
    heads = heads.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("root", "set_id").alias("root"), "head")
    names = heads.groupBy("root").agg(F.min("head").alias("head"))
    names = heads.select("set_id", "root").join(names, "root").select(
        "set_id", F.col("head.doc_id").alias("component_id"), F.col("head.row_key").alias("kept_key"))
    blank = F.col("n_shingles") == 0
    return marked.join(names, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(blank, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "row_key", F.when(blank, F.col("row_key")).otherwise(F.col("kept_key")).alias("kept_key"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep the first document of every group of :func:`similar_documents`.

    All columns stay.  Documents without words are in no group and all stay;
    rows with equal ``doc_id`` and ``text`` count once.
    """
    groups = written(similar_documents(docs, width, percent).select("row_key", "kept_key"), "groups")
    dropped = written(groups.filter("row_key != kept_key").select("row_key").distinct(), "dropped")
    kept = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(
        sent_if_small(dropped), "row_key", "left_anti")
    if not groups.groupBy("row_key").count().filter("count > 1").isEmpty():
        kept = kept.dropDuplicates(["row_key"])
    return kept.select(*docs.columns)
