"""Corpora as files of compressed token ids.

Texts are range-partitioned by document id, turned into ids and packed into
blocks by :mod:`tessera.llm.id_codec`.  A file of the format is a Parquet file
with one row per block: its place, the documents it holds, their sizes and the
coded ids.  Spark's writer commits the files, so a lost executor leaves no half
of one, and any reader of the store can decode blocks alone.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.id_codec import decode_ids, encode_ids
from tessera.llm.tables import writing
from tessera.llm.words import find_words, text_slices

#: Ids that a block gathers before it is closed (at the end of a document).
BLOCK_IDS = 1 << 21
#: Distinct words whose ids a Python process remembers.
REMEMBERED = 1 << 20
#: Bytes of text encoded at once, each of which takes many bytes of memory meanwhile.
ENCODED_BYTES = 1 << 20
#: Words tokenized at once; the library keeps much more than the ids of each.
BATCH_WORDS = 5000

#: The rule of tokenizers whose tokens are parts of a run of letters (or an English
#: ending after an apostrophe), of a digit, or of a run of other marks.
_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LETTER, _DIGIT, _MARK, _APOSTROPHE = 1, 2, 3, 4  # other bytes, all non-ASCII ones too, are 0
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[0x21:0x7F] = _MARK
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KIND[0x30:0x3A] = _DIGIT
_KIND[ord("'")] = _APOSTROPHE
#: Pairs of kinds between which no token of that rule lies, whatever stands around them.
_PARTED = np.zeros(64, dtype=bool)
_PARTED[[8 * a + b for a, b in (
    (_LETTER, _DIGIT), (_LETTER, _MARK), (_LETTER, _APOSTROPHE), (_DIGIT, _LETTER), (_DIGIT, _MARK),
    (_DIGIT, _APOSTROPHE), (_MARK, _LETTER), (_MARK, _DIGIT), (_APOSTROPHE, _DIGIT))]] = True


def _parted(data: np.ndarray) -> np.ndarray:
    """The bytes before which every text may be cut without changing its tokens."""
    kind = _KIND[data]
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = _PARTED[(kind[:-1] << 3) | kind[1:]]
    return cuts


class WordTokenizer:
    """Ids of texts from a tokenizer whose tokens never cross white space.

    Each distinct word is tokenized once and its ids are then copied, which
    gives the ids of the whole text.  If the tokenizer also parts letters, digits
    and marks, so are the words, and far fewer of them are distinct.  Texts that
    may contain a special token are tokenized directly.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        rule = json.loads(definition).get("pre_tokenizer") or {}
        rules = rule.get("pretokenizers") or [rule]
        self.parts = rules[0].get("pattern") == {"Regex": _RUNS}
        self.special = [t.content.encode() for t in
                        self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begin = self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray) -> None:
        """Tokenize those of some distinct words, in order of their hashes, that are new."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != hashes[at < len(self.known)]
        if not new.any():
            return
        raw = data.tobytes()
        words = [raw[a:b].decode("utf-8", "replace") for a, b in
                 zip(starts[new].tolist(), ends[new].tolist())]
        found = [e.ids for i in range(0, len(words), BATCH_WORDS) for e in
                 self.tokenizer.encode_batch_fast(words[i:i + BATCH_WORDS], add_special_tokens=False)]
        size = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        begin = len(self.pool) + np.cumsum(size) - size
        self.pool = np.concatenate([self.pool, np.fromiter(
            chain.from_iterable(found), dtype=np.int32, count=int(size.sum()))])
        self.known = np.insert(self.known, at[new], hashes[new])
        self.begin = np.insert(self.begin, at[new], begin)
        self.size = np.insert(self.size, at[new], size)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of runs of texts laid end to end, and the size of each text."""
        for a, b, data, offsets in text_slices(texts, ENCODED_BYTES):
            if any(token in memoryview(data).tobytes() for token in self.special):
                strings = [t or "" for t in texts[a:b].to_pylist()]
                found = [e.ids for e in
                         self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
                yield (np.array([i for ids in found for i in ids], dtype=np.int32),
                       np.array([len(ids) for ids in found], dtype=np.int64))
                continue
            words = find_words(data, offsets, cuts=_parted(data) if self.parts else None)
            distinct, first, place = np.unique(words.hash, return_index=True, return_inverse=True)
            self._learn(data, words.start[first], words.end[first], distinct)
            at = np.searchsorted(self.known, distinct)
            size = self.size[at][place]
            ends = np.concatenate(([0], np.cumsum(size)))
            ids = self.pool[np.repeat(self.begin[at][place] - ends[:-1], size) + np.arange(ends[-1])]
            yield ids, np.diff(ends[words.first])


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python process, kept for its next tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _with_ends(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> np.ndarray:
    out = np.full(len(ids) + len(sizes), end_id, dtype=np.int32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(sizes)), sizes)] = ids
    return out


def _pack(shared, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        names, ids, sizes, held, number = [], [], [], 0, 0

        def block() -> pa.RecordBatch:
            docs = pa.concat_arrays(names)
            row = [pa.array([number], pa.int64()),
                   pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                   pa.array([np.concatenate(sizes)], pa.list_(pa.int64())),
                   pa.array([encode_ids(np.concatenate(ids))], pa.binary())]
            return pa.record_batch(row, ["block", "doc_ids", "sizes", "ids"])
        for batch in batches:
            row = 0
            for found, size in tokenizer.encode(batch.column("text")):
                names.append(batch.column("doc_id")[row:row + len(size)])
                ids.append(_with_ends(found, size, end_id))
                sizes.append(size + 1)
                row += len(size)
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    number, held = number + 1, 0
                    for part in (names, ids, sizes):
                        part.clear()
        if names:
            yield block()
    return run


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write the token ids of every text to ``path`` in ascending ``doc_id`` order.

    ``docs`` has ``doc_id, text``; other columns are ignored.  Every document
    ends with ``end_id``; a null or empty text has that id alone.  Rows with a
    null id come first, rows with equal ids in a fixed order of their texts.
    The tokenizer's definition travels with the job, so only the caller needs
    its file.  ``path`` must not exist.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    order = ["doc_id", F.xxhash64("text")]
    blocks = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_pack(shared, end_id),
                          f"block long, doc_ids array<{kind}>, sizes array<long>, ids binary")
              .withColumn("part", F.spark_partition_id()))
    with writing(docs.sparkSession):
        blocks.write.parquet(path)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            ids = decode_ids(batch.column("ids")[i].as_py()).astype("<u4")
            sizes = batch.column("sizes")[i].values.to_numpy()
            ends = np.cumsum(sizes)
            if len(ids) != (ends[-1] if len(ends) else 0):
                raise ValueError("a block's documents do not add up to its ids")
            starts = ends - sizes + batch.column("before")[i].as_py()
            runs = pa.LargeListArray.from_arrays(
                np.concatenate(([0], ends)), pa.array(ids.astype(np.int32)))
            yield pa.record_batch([batch.column("doc_ids")[i].values, pa.array(starts), runs],
                                  ["doc_id", "start", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpack(batches):
        ids = batch.column("ids")
        ends = ids.offsets.to_numpy()
        data = memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        yield pa.record_batch([batch.column("doc_id"), batch.column("start"),
                               pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def _blocks(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """The blocks with the number of ids before each, and the type of doc ids."""
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", F.aggregate(
        "sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # one row per written file, then one per block of a file
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("p"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    before = (sizes.withColumn("b", within).join(parts, "part")
              .select("part", "block", (F.col("p") + F.col("b")).alias("before")))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.join(before, ["part", "block"]).select("before", "doc_ids", "sizes", "ids"), kind


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``path``: ``doc_id, start`` (ids of all documents
    before it) and ``ids``.  Damaged blocks raise an error."""
    blocks, kind = _blocks(spark, path)
    return blocks.mapInArrow(_unpack_lists, f"doc_id {kind}, start long, ids array<int>")


def _unpack_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _unpack(batches):
        yield batch.set_column(2, "ids", batch.column("ids").cast(pa.list_(pa.int32())))


def digest_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of ``path``: ``doc_id, start, n_tokens`` and ``ids_crc32``,
    the checksum of its ids as little-endian 32-bit numbers."""
    blocks, kind = _blocks(spark, path)
    return blocks.mapInArrow(_digest, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
