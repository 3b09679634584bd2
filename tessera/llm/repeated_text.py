"""Remove text that an earlier document already holds, byte for byte.

Every window of ``width`` bytes has an anchor, the smallest hash of the short strings
inside it, so equal windows meet under the same anchor wherever they stand.
Neighbouring windows with one anchor form a run.  Runs are grouped by anchor: a run
that an earlier document repeats as a whole is settled there.  The other runs of a
shared anchor are indexed: each shard of documents sorts the suffixes of its runs
into a Burrows-Wheeler transform, and the transforms of all shards are merged by
refining their interleave.  After ``h`` rounds the merged suffixes are grouped by their
first ``h`` bytes, so the common prefixes come with the merge, no suffix is sorted again,
and the groups of round ``width`` are the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import sent_if_small, written
from tessera.llm.words import _Powers, mix, text_slices

#: Bytes of the strings whose hashes anchor a window.
ANCHOR = 24
#: Bytes of text whose runs one task groups, and bytes of runs that one task merges.
GROUPED_BYTES = 8 << 20
MERGED_BYTES = 1 << 20
#: Bytes of text hashed at once.
SLICE_BYTES = 1 << 20
#: Ends a string in a transform; no UTF-8 text holds this byte.
END = 0xFF
#: Rounds between two searches for suffixes that no other document shares.
PRUNE_EVERY = 4

_BYTE_MIX = np.random.Generator(np.random.PCG64(31)).integers(0, 1 << 64, 256, dtype=np.uint64)
_KEYS = "doc long, text_hash long"
_LAST = (1 << 63) - 1


def _planes(numbers: np.ndarray) -> bytes:
    """Store numbers byte plane by byte plane; equal upper bytes then compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(stored: bytes, dtype) -> np.ndarray:
    planes = np.frombuffer(stored, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _block(anchors: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(anchors + np.uint64(1)) % np.uint64(blocks)).astype(np.int64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int):
    """Runs of windows with one anchor: text number, start, windows, anchor, hash of the run.

    Starts count from the beginning of ``data``.  Texts shorter than ``width`` have none.
    """
    n, short = len(data), min(ANCHOR, width)
    texts = np.flatnonzero(np.diff(offsets) >= width)
    if not len(texts):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    up, down = _Powers.of(n + 1)
    sums = np.empty(n + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_MIX[data] * up[:n], out=sums[1:])
    low = mix((sums[short:] - sums[:-short]) * down[:n - short + 1])
    strings, reach = width - short + 1, 1
    while 2 * reach <= strings:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < strings:
        low = np.minimum(low[:reach - strings], low[strings - reach:])
    opens = np.concatenate(([True], low[1:] != low[:-1], [True]))
    opens[offsets[texts]] = True
    opens[offsets[texts + 1] - width + 1] = True
    edges = np.flatnonzero(opens)
    start, end = edges[:-1], edges[1:]
    text = np.searchsorted(offsets, start, "right") - 1
    inside = start + width <= offsets[text + 1]
    text, start, end = text[inside], start[inside], end[inside]
    whole = mix((sums[end - 1 + width] - sums[start]) * down[start])
    return text, start, end - start, low[start], whole


def _find_runs(width: int, blocks: int):
    names = ["block", "anchors", "hashes", "docs", "texts", "places"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            hashes = batch.column("text_hash").to_numpy()
            for a, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                text, start, windows, anchor, whole = anchored_runs(data, offsets, width)
                if not len(text):
                    continue
                block = _block(anchor, blocks)
                order = np.argsort(block, kind="stable")
                edges = np.flatnonzero(np.diff(block[order], prepend=-1))
                place = np.stack([start - offsets[text], windows], axis=1).astype(np.uint32)
                columns = [[] for _ in names]
                for rows in np.split(order, edges[1:]):
                    at = text[rows] + a
                    for column, value in zip(columns, (
                            block[rows[0]], _planes(anchor[rows]), _planes(whole[rows]),
                            _planes(docs[at]), _planes(hashes[at]), _planes(place[rows]))):
                        column.append(value)
                yield pa.record_batch([pa.array(columns[0], pa.int64()),
                                       *[pa.array(c, pa.binary()) for c in columns[1:]]], names)
    return run


def _starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.zeros(len(sorted_columns[0]), dtype=bool)
    new[:1] = True
    for c in sorted_columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _group_runs(table: pa.Table) -> pa.Table:
    """Runs that go as a whole (without anchor), and runs to index (with it)."""
    def column(name, dtype):
        return np.concatenate([_numbers(c.as_py(), dtype) for c in table.column(name)])

    anchor, whole, doc = (column(c, t) for c, t in (
        ("anchors", np.uint64), ("hashes", np.uint64), ("docs", np.int64)))
    order = np.lexsort((doc, whole, anchor))
    anchor, whole, doc = anchor[order], whole[order], doc[order]
    run, group = _starts(anchor, whole), _starts(anchor)
    gone = doc > doc[run][np.cumsum(run) - 1]
    first = np.flatnonzero(group)
    shared = ((np.minimum.reduceat(doc, first) < np.maximum.reduceat(doc, first))
              & (np.add.reduceat(run.astype(np.int64), first) > 1))
    kept = gone | shared[np.cumsum(group) - 1]
    order, gone = order[kept], gone[kept]
    place = np.concatenate([_numbers(c.as_py(), np.dtype("V8")) for c in table.column("places")])
    place = place[order].view(np.uint32).reshape(-1, 2).astype(np.int64)
    return pa.table([pa.array(doc[kept]), pa.array(column("texts", np.int64)[order]),
                     pa.array(place[:, 0]), pa.array(place[:, 1]),
                     pa.array(anchor[kept].view(np.int64), mask=gone)],
                    ["doc", "text_hash", "start", "windows", "anchor"])


def transform(text: np.ndarray) -> np.ndarray:
    """Burrows-Wheeler transform of strings that each end with ``END``.

    Ends sort after all bytes, and among themselves by the order of the strings.
    """
    n, reach = len(text), 7
    padded = np.concatenate((text, np.zeros(reach, dtype=np.uint8))).astype(np.int64)
    key, going = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
    for k in range(reach):  # the first bytes at once, up to the end of the string
        key = (key << 8) | np.where(going, padded[k:k + n], 0)
        going &= padded[k:k + n] != END
    order = np.argsort(key, kind="stable")
    new = _starts(key[order]) | ~going[order]  # ends differ, so the order is settled there
    new[1:] |= ~going[order[:-1]]
    while not new.all():
        rank = np.empty(n + reach, dtype=np.int64)
        rank[order] = np.cumsum(new)
        rank[n:] = 0
        key = rank[:n] * (n + 1) + rank[reach:]
        order = np.argsort(key)
        new = _starts(key[order])
        reach *= 2
    before = np.concatenate((text[-1:], text[:-1]))
    return before[order]


def merged_repeats(transforms: list[np.ndarray], docs: np.ndarray, width: int):
    """Merge transforms; find windows that also start in a smaller document.

    ``docs`` holds the document of every string, shard after shard.  Returns the string
    of each such window and how many bytes of the string follow its start.
    """
    symbols = np.concatenate(transforms)
    sizes = np.array([len(t) for t in transforms])
    shard = np.repeat(np.arange(len(transforms)), sizes)
    order = np.lexsort((symbols, shard))
    previous = np.empty(len(symbols), dtype=np.int64)  # slot of the suffix one byte longer
    previous[order] = np.arange(len(symbols))
    # walk every string from its end to number the suffixes
    string = np.empty(len(symbols), dtype=np.int64)
    length = np.empty(len(symbols), dtype=np.int64)
    slot, number, step = np.flatnonzero(symbols[order] == END), np.arange(len(docs)), 0
    while len(slot):
        string[slot], length[slot] = number, step
        more = symbols[slot] != END
        slot, number, step = previous[slot[more]], number[more], step + 1
    doc = docs[string]
    slots, group = np.arange(len(symbols)), np.zeros(len(symbols), dtype=np.int64)
    for depth in range(1, width + 1):
        symbol = symbols[slots]
        inner = np.flatnonzero(symbol != END)
        move = inner[np.argsort(symbol[inner], kind="stable")]
        new = _starts(symbol[move], group[move])
        slots, group = previous[slots[move]], np.cumsum(new)
        if len(slots) and (depth % PRUNE_EVERY == 0 or depth == width):
            first = np.flatnonzero(new)
            least = np.minimum.reduceat(doc[slots], first)
            shared = (least < np.maximum.reduceat(doc[slots], first))[group - 1]
            if depth == width:
                shared &= doc[slots] > least[group - 1]
            slots, group = slots[shared], group[shared]
    return string[slots], length[slots]


def _index_runs(width: int, blocks: int):
    names = ["block", "transform", "docs", "texts", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            of = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
            runs = runs.flatten()
            start, windows = runs.field("start").to_numpy(), runs.field("windows").to_numpy()
            block = _block(runs.field("anchor").to_numpy().view(np.uint64), blocks)
            docs = batch.column("doc").to_numpy()[of]
            hashes = batch.column("text_hash").to_numpy()[of]
            text = batch.column("text").cast(pa.large_string())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:]
            data = np.frombuffer(text.buffers()[2], np.uint8)
            order = np.argsort(block, kind="stable")
            edges = np.flatnonzero(np.diff(block[order], prepend=-1))
            for rows in np.split(order, edges[1:]) if len(order) else ():
                size = windows[rows] + width  # with the end mark
                close = np.cumsum(size)
                begin = offsets[of[rows]] + start[rows]
                at = np.repeat(begin - (close - size), size) + np.arange(close[-1])
                strings = data[np.minimum(at, len(data) - 1)]
                strings[close - 1] = END
                yield pa.record_batch([
                    pa.array([block[rows[0]]], pa.int64()),
                    pa.array([transform(strings).tobytes()], pa.binary()),
                    *[pa.array([_planes(c)], pa.binary()) for c in (
                        docs[rows], hashes[rows], start[rows] + size - 1)]], names)
    return run


def _merge_shards(width: int):
    def run(table: pa.Table) -> pa.Table:
        docs, hashes, ends = (
            np.concatenate([_numbers(c.as_py(), np.int64) for c in table.column(name)])
            for name in ("docs", "texts", "ends"))
        string, length = merged_repeats(
            [np.frombuffer(t.as_py(), np.uint8) for t in table.column("transform")], docs, width)
        start = ends[string] - length
        order = np.lexsort((start, string))
        string, start = string[order], start[order]
        new = _starts(string, start - np.arange(len(start)))
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(start)) - 1 if len(first) else first
        return pa.table([pa.array(docs[string[first]]), pa.array(hashes[string[first]]),
                         pa.array(start[first]), pa.array(start[last] + width)],
                        ["doc", "text_hash", "from", "until"])
    return run


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching spans of each document."""
    span = pa.list_(pa.struct([("from", pa.int64()), ("until", pa.int64())]))
    for batch in batches:
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), np.diff(spans.offsets.to_numpy()))
        spans = spans.flatten()
        begin, until = spans.field("from").to_numpy(), spans.field("until").to_numpy()
        order = np.lexsort((begin, row))
        row, begin, until = row[order], begin[order], until[order]
        shift = row * (int(until.max(initial=0)) + 2)  # keeps documents apart
        reach = np.maximum.accumulate(until + shift) if len(row) else until
        new = np.ones(len(row), dtype=bool)
        new[1:] = (begin + shift)[1:] > reach[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        joined = pa.StructArray.from_arrays(
            [pa.array(begin[first]), pa.array((reach - shift)[last])], ["from", "until"])
        offsets = np.searchsorted(row[first], np.arange(batch.num_rows + 1)).astype(np.int32)
        yield pa.record_batch([batch.column("doc"), batch.column("text_hash"),
                               pa.ListArray.from_arrays(pa.array(offsets), joined).cast(span)],
                              ["doc", "text_hash", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            parts, at = [], 0
            for span in spans.as_py() or ():
                parts.append(data[at:span["from"]])
                at = span["until"]
            parts.append(data[at:])
            kept.append(b"".join(parts))
            removed.append(len(data) - len(kept[-1]))
        yield pa.record_batch([batch.column("doc_id"), pa.array(kept, pa.binary()),
                               pa.array(removed, pa.int64()), batch.column("spans")],
                              ["doc_id", "kept", "n_removed", "spans"])


def repeated_spans(docs: DataFrame, width: int = 50) -> DataFrame:
    """Byte ranges covered by ``width`` bytes that also start in a document with a smaller id.

    ``docs`` has integer ``doc_id`` and ``text``.  Returns ``doc, text_hash, spans``, one row
    per text with repeats: ``doc`` is the id (the largest number for a null one),
    ``text_hash`` is ``xxhash64`` of the text.
    """
    texts = docs.filter(F.length("text") > 0).select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"),
        F.xxhash64("text").alias("text_hash"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // GROUPED_BYTES + 1
    runs = written(
        texts.mapInArrow(_find_runs(width, blocks), "block long, anchors binary, hashes binary, "
                                                    "docs binary, texts binary, places binary")
        .groupBy("block").applyInArrow(
            _group_runs, f"{_KEYS}, start long, windows long, anchor long"), "runs")
    whole = runs.filter("anchor is null").select(
        "doc", "text_hash", F.col("start").alias("from"),
        (F.col("start") + F.col("windows") + (width - 1)).alias("until"))
    open_runs = runs.filter("anchor is not null")
    size = open_runs.agg(F.sum(F.col("windows") + width)).first()[0] or 0
    wanted = open_runs.groupBy("doc", "text_hash").agg(
        F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    parts = (texts.join(wanted, ["doc", "text_hash"])
             .mapInArrow(_index_runs(width, size // MERGED_BYTES + 1),
                         "block long, transform binary, docs binary, texts binary, ends binary")
             .groupBy("block").applyInArrow(_merge_shards(width), f"{_KEYS}, from long, until long"))
    return (whole.unionByName(parts).groupBy("doc", "text_hash")
            .agg(F.collect_list(F.struct("from", "until")).alias("spans"))
            .mapInArrow(_join_spans, f"{_KEYS}, spans array<struct<from: long, until: long>>"))


def without_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """Every document without the bytes that an earlier one already holds.

    A byte goes if it lies in any ``width`` bytes that also start in a document with a
    smaller ``doc_id``; the texts are compared as they came in.  Rows with one id count as
    the same document, and a null id as the last.  Other columns are ignored.  Returns
    ``doc_id, kept`` (bytes, since a cut may split a character), ``n_removed`` and ``spans``
    (the byte ranges cut out; null if none).  A null text counts as empty.
    """
    found = sent_if_small(written(repeated_spans(docs, width), "spans")).withColumnRenamed(
        "text_hash", "hash")
    rows = docs.select("doc_id", "text")
    doc = F.coalesce(rows.doc_id.cast("long"), F.lit(_LAST))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.join(found, (doc == found.doc) & (F.xxhash64(rows.text) == found.hash), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, f"doc_id {kind}, kept binary, n_removed long, "
                              "spans array<struct<from: long, until: long>>"))
