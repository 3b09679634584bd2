"""Mine phrases whose words stand together more often than chance explains.

Texts are coded once as lists of word numbers.  Neighbouring numbers are counted
in one counting quotient filter per shard of text; the sorted filters merge key
range by key range.  A pair that is frequent gets a number of its own, and the
texts are coded again with these: two overlapping frequent phrases of k words side by
side are one phrase of k + 1 words.  A phrase is never more frequent than its parts,
so no frequent phrase is missed.  No task needs a dictionary of all phrases: each
shard gets the numbers of its own words and pairs back, as rows grouped with its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm import quotient_filter as Q
from tessera.llm.tables import sent_if_small, written
from tessera.llm.words import find_words, mix, text_slices
from tessera.operators.sequence import global_positions

#: Words are runs of anything but blanks, tabs and the marks that end a piece.
_ENDS = [*b".,;:!?", *range(0x0A, 0x0E)]
_INSIDE = np.ones(256, dtype=bool)
_INSIDE[[0x20, 0x09, *_ENDS]] = False
_IS_END = np.zeros(256, dtype=np.int32)
_IS_END[_ENDS] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Quotient bits of a filter; a shard holds about half a million words.
QUOTIENT = 19
#: Words of text per range of keys that one task merges.
MERGED_WORDS = 1_000_000
#: Numbers of words and phrases must fit this many bits.
NUMBER_BITS = 31
_OPENS = np.uint32(1 << NUMBER_BITS)

_CODED = "part long, codes binary"


def _store(codes: np.ndarray) -> bytes:
    """Codes byte plane by byte plane, so that their empty upper bytes compress well."""
    return codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _load(stored: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(stored.as_buffer(), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _word_strings(words, rows: np.ndarray) -> pa.Array:
    """The words in ``rows``, A-Z as a-z."""
    start, size = words.start[rows], words.end[rows] - words.start[rows]
    ends = np.cumsum(size)
    at = np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(rows), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(_LOWER[words.data[at]].tobytes())])


def _code_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into shards: a shard's coded text in one row, then its distinct words."""
    context = TaskContext.get()
    part = (context.partitionId() if context else 0) << 32
    names = ["part", "codes", "number", "lang", "word", "n"]
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        lang_of = langs.indices.to_numpy(zero_copy_only=False)
        for a, b, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, _INSIDE)
            if not len(words.start):
                continue
            lang = np.repeat(lang_of[a:b], np.diff(words.first)).astype(np.uint64)
            piece = np.cumsum(_IS_END[data], dtype=np.int32)[words.start]
            opens = np.ones(len(piece), dtype=bool)
            np.not_equal(piece[1:], piece[:-1], out=opens[1:])
            opens[words.first[:-1][np.diff(words.first) > 0]] = True
            _, rows, codes, n = np.unique(mix(words.hash + lang), return_index=True,
                                          return_inverse=True, return_counts=True)
            order = np.argsort(-n, kind="stable")  # frequent words get small numbers
            number = np.empty(len(n), dtype=np.uint32)
            number[order] = np.arange(len(n), dtype=np.uint32)
            codes = number[codes] | np.where(opens, _OPENS, np.uint32(0))
            rows, n = rows[order], n[order]
            m = len(rows)
            yield pa.record_batch([
                pa.array([part], pa.int64()), pa.array([_store(codes)], pa.binary()),
                pa.nulls(1, pa.int64()), pa.nulls(1, pa.string()), pa.nulls(1, pa.string()),
                pa.nulls(1, pa.int64())], names)
            yield pa.record_batch([
                pa.array(np.full(m, part), pa.int64()), pa.nulls(m, pa.binary()),
                pa.array(np.arange(m), pa.int64()),
                langs.dictionary.take(pa.array(lang[rows].astype(np.int64))),
                _word_strings(words, rows), pa.array(n, pa.int64())], names)
            part += 1


def _without_lone(codes: np.ndarray) -> bytes:
    """Leave out numbers without a neighbour, which no longer phrase can hold."""
    if not len(codes):
        return b""
    opens = (codes & _OPENS) != 0
    last = np.concatenate((opens[1:], [True]))
    return _store(codes[~(opens & last)])


def _renumbered(codes: np.ndarray, opens: np.ndarray) -> bytes:
    """Codes of known items (above 0), each run of them opened; unknown ones break runs."""
    known = codes > 0
    opens = opens | np.concatenate(([True], ~known[:-1]))
    return _without_lone((codes | np.where(opens, _OPENS, np.uint32(0)))[known])


def _recoded(shard: pa.Table, codes: list[bytes]) -> pa.Table:
    return pa.table([shard.column("part").slice(0, len(codes)), pa.array(codes, pa.binary())],
                    ["part", "codes"])


def _with_word_numbers(shard: pa.Table, found: pa.Table) -> pa.Table:
    """Code a shard with the numbers of its frequent words; without any, it is left out."""
    if not shard.num_rows or not found.num_rows:
        return _recoded(shard, [])
    codes = _load(shard.column("codes")[0])
    local = codes & ~_OPENS
    number = np.zeros(int(local.max()) + 1, dtype=np.uint32)
    number[found.column("number").to_numpy()] = found.column("id").to_numpy()
    return _recoded(shard, [_renumbered(number[local], (codes & _OPENS) != 0)])


def _pairs(codes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed neighbours of each place, and the places that have one on their right."""
    places = np.flatnonzero((codes[1:] & _OPENS) == 0)
    plain = (codes & ~_OPENS).astype(np.uint64)
    return (plain[places] << np.uint64(bits)) | plain[places + 1], places


def _count_pairs(bits: int, layout: Q.Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in zip(batch.column("part").to_pylist(), batch.column("codes")):
                pairs, _ = _pairs(_load(codes), bits)
                stored = list(Q.split(*np.unique(pairs, return_counts=True), layout))
                yield pa.record_batch([
                    pa.array([b for b, _ in stored], pa.int64()),
                    pa.array([part] * len(stored), pa.int64()),
                    pa.array([f for _, f in stored], pa.binary())], ["block", "part", "counts"])
    return run


def _merge_pairs(bits: int, layout: Q.Layout, least: int):
    """Merge the filters of a key range; number the frequent pairs and tell each shard."""
    names = ["part", "pairs", "ids", "id", "first", "rest", "count"]

    def run(table: pa.Table) -> pa.Table:
        block = table.column("block")[0].as_py()
        filters = [Q.from_bytes(f.as_py(), block, layout) for f in table.column("counts")]
        keys, counts = Q.merge(filters)
        keys, counts = keys[counts >= least], counts[counts >= least]
        ids = np.arange(len(keys), dtype=np.int64) * layout.blocks + block + 1
        plain = layout.restore(keys)
        parts, pairs, numbers = [], [], []
        for part, (own, _) in zip(table.column("part").to_pylist(), filters):
            mine = np.isin(keys, own, assume_unique=True)
            if mine.any():
                parts.append(part)
                pairs.append(plain[mine].tobytes())
                numbers.append(ids[mine].tobytes())
        n, m = len(parts), len(keys)
        half = np.uint64((1 << bits) - 1)
        return pa.concat_tables([
            pa.table([pa.array(parts, pa.int64()), pa.array(pairs, pa.binary()),
                      pa.array(numbers, pa.binary()), *[pa.nulls(n, pa.int64())] * 4], names),
            pa.table([pa.nulls(m, pa.int64()), *[pa.nulls(m, pa.binary())] * 2, pa.array(ids),
                      pa.array((plain >> np.uint64(bits)).astype(np.int64)),
                      pa.array((plain & half).astype(np.int64)),
                      pa.array(counts.astype(np.int64))], names)])
    return run


def _with_pair_numbers(bits: int):
    def run(shard: pa.Table, found: pa.Table) -> pa.Table:
        if not shard.num_rows or not found.num_rows:
            return _recoded(shard, [])
        codes = _load(shard.column("codes")[0])
        keys = np.frombuffer(b"".join(found.column("pairs").to_pylist()), np.uint64)
        ids = np.frombuffer(b"".join(found.column("ids").to_pylist()), np.int64)
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        pairs, places = _pairs(codes, bits)
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        new = np.zeros(len(codes), dtype=np.uint32)
        new[places] = np.where(keys[at] == pairs, ids[at], 0)
        return _recoded(shard, [_renumbered(new, (codes & _OPENS) != 0)])
    return run


def _bits(numbered: DataFrame) -> int:
    bits = max(1, int(numbered.agg(F.max("id")).first()[0] or 0).bit_length())
    if bits > NUMBER_BITS:
        raise ValueError("too many frequent phrases: raise least")
    return bits


def frequent_phrases(docs: DataFrame, least: int = 100,
                     longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``docs`` has ``text, lang``; a null language counts as ``und``, a null text as empty.
    A-Z counts as a-z.  Words are separated by blanks and tabs; phrases do not cross
    line ends or the marks ``. , ; : ! ?``.  Returns the phrases (``size, id, lang, phrase,
    last, count, first, rest``, where ``first`` and ``rest`` are the ids of the phrases without
    the last and the first word) and the languages (``lang, n``, all their words).
    """
    spark = docs.sparkSession
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    shards = written(texts.mapInArrow(
        _code_texts, f"{_CODED}, number long, lang string, word string, n long"), "shards")
    words = shards.filter("codes is null").select("part", "number", "lang", "word", "n")
    totals = written(words.groupBy("lang").agg(F.sum("n").alias("n")), "words")
    # written first, as sorting reads its input twice and few of all words are frequent
    frequent = written(words.groupBy("lang", "word").agg(F.sum("n").alias("count"))
                       .filter(F.col("count") >= least), "frequent")
    frequent = written(global_positions(frequent, [F.col("lang"), F.col("word")], "id")
                       .withColumn("id", F.col("id") + 1), "vocabulary")
    found = (words.join(sent_if_small(frequent.select("lang", "word", "id")), ["lang", "word"])
             .select(F.col("part").alias("shard"), "number", "id"))
    coded = written(shards.filter("codes is not null").select("part", "codes").groupBy("part")
                    .cogroup(found.groupBy("shard")).applyInArrow(_with_word_numbers, _CODED),
                    "coded")
    blocks = max(1, -(-(totals.agg(F.sum("n")).first()[0] or 0) // MERGED_WORDS))
    level = frequent.select(F.lit(1).alias("size"), "id", "lang", F.col("word").alias("phrase"),
                            F.col("word").alias("last"), "count",
                            F.lit(None).cast("long").alias("first"),
                            F.lit(None).cast("long").alias("rest"))
    levels = [level]
    for size in range(2, longest + 1):
        bits = _bits(level)
        layout = Q.Layout.of(2 * bits, QUOTIENT, min(blocks, 1 << bits))
        merged = written(
            coded.filter(F.length("codes") > 0)
            .mapInArrow(_count_pairs(bits, layout), "block long, part long, counts binary")
            .groupBy("block").applyInArrow(
                _merge_pairs(bits, layout, least),
                "part long, pairs binary, ids binary, id long, first long, rest long, count long"),
            "pairs")
        head = level.select(F.col("id").alias("first"), "lang", "phrase")
        tail = level.select(F.col("id").alias("rest"), "last")
        level = written(merged.filter("part is null").join(head, "first").join(tail, "rest").select(
            F.lit(size).alias("size"), "id", "lang",
            F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "count", "first", "rest"),
            "phrases")
        levels.append(level)
        if size < longest:
            found = merged.filter("part is not null").select(
                F.col("part").alias("shard"), "pairs", "ids")
            coded = written(coded.groupBy("part").cogroup(found.groupBy("shard"))
                            .applyInArrow(_with_pair_numbers(bits), _CODED), "coded")
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    return phrases, totals


def collocations(docs: DataFrame, least: int = 100, longest: int = 5,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts attract each other most.

    A phrase is cut in two at the place where its score, 1000 times the count that it
    has over the count that chance would give it, is lowest (the first such place).  A
    phrase that a longer one always accompanies is left out.  Ties go by count, then by
    the bytes of the phrase.  Reads texts as :func:`frequent_phrases` does.  Returns ``lang,
    rank, phrase, a`` (its count), ``l, r`` (those of its two parts), ``n`` (words of the
    language) and ``score``, rounded down.  A table without words gives no rows.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    longer = phrases.filter("size > 1").select(
        (F.col("size") - 1).alias("size"), F.explode(F.array("first", "rest")).alias("id"),
        F.col("count").alias("within")).groupBy("size", "id").agg(F.max("within").alias("within"))
    candidates = (phrases.filter("size > 1").join(longer, ["size", "id"], "left")
                  .filter("within is null or within < count"))
    words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), F.explode(
        F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), words.alias("words"))
    cuts = cuts.select("lang", "phrase", "a", "cut",
                       F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ")
                       .alias("right"))
    counts = phrases.select("lang", "phrase", "count")
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part),
                                       F.col("count").alias(name)), ["lang", part])
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "anlr"}
    score = F.expr(f"({exact['a']} * {exact['n']} * 1000BD) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"))
