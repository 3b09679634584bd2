"""Find benchmark phrases in a corpus with a positional inverted index.

The index is split by document: every batch of texts gets its own posting
lists (term -> word positions) for the terms that occur in the phrases, as a
search engine keeps one index per shard.  A phrase starts with the posting list
of its rarest term in the shard, shifted by the term's offset, and keeps the
starts that the lists of its other terms confirm.  No posting leaves its task
and no pair of texts is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import sent_if_small, written
from tessera.llm.words import ALPHANUMERIC, find_words, text_slices

#: Characters of benchmark text sent to the tasks at once; a larger benchmark
#: is searched in several passes.
PASS_CHARS = 32_000_000
#: Candidate starts checked at once within a task.
CANDIDATES = 1 << 21
#: Bytes of text hashed at once; of a shard, only the hashes stay in memory.
HASHED_BYTES = 1 << 19


class Phrases:
    """All windows of ``width`` words of some items, as rows of term numbers."""

    def __init__(self, ids: list[str], texts: pa.Array, width: int):
        self.ids = np.array(ids, dtype=object)
        rows: dict[int, list[np.ndarray]] = {}
        item = 0
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC)
            for a, b in zip(words.first[:-1], words.first[1:]):
                size = min(width, int(b - a))
                if size:
                    windows = np.lib.stride_tricks.sliding_window_view(words.hash[a:b], size)
                    numbered = np.empty((len(windows), size + 1), dtype=np.uint64)
                    numbered[:, 0], numbered[:, 1:] = item, windows
                    rows.setdefault(size, []).append(numbered)
                item += 1
        every = {size: np.unique(np.concatenate(r), axis=0) for size, r in rows.items()}
        self.terms = np.unique(np.concatenate([w[:, 1:].ravel() for w in every.values()])
                               if every else np.zeros(0, dtype=np.uint64))
        self.windows = [(w[:, 0].astype(np.int64), np.searchsorted(self.terms, w[:, 1:]))
                        for w in every.values()]


def find_phrases(first: np.ndarray, hashes: np.ndarray, phrases: Phrases,
                 misses: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and item of every phrase occurrence in one shard.

    With ``misses`` above 0, up to so many words of a window may differ or be
    absent from their places (a proximity match); the window is then looked up
    under its ``misses + 1`` rarest terms, one of which must be in place.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.terms) or not len(hashes):
        return none, none, none
    term = np.searchsorted(phrases.terms, hashes)
    term[term == len(phrases.terms)] = 0
    term[phrases.terms[term] != hashes] = -1
    known = np.flatnonzero(term >= 0)
    postings = known[np.argsort(term[known], kind="stable")]
    lengths = np.bincount(term[known], minlength=len(phrases.terms))
    begins = np.concatenate(([0], np.cumsum(lengths)))
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = []
    for items, windows in phrases.windows:
        width = windows.shape[1]
        if misses >= width:
            raise ValueError("a match needs at least one word in place")
        rarest = np.argsort(lengths[windows], axis=1, kind="stable")
        for anchor in range(misses + 1):
            offset = rarest[:, anchor]
            anchor_term = windows[np.arange(len(windows)), offset]
            counts = lengths[anchor_term]
            steps = np.cumsum(counts)
            row = 0
            while row < len(windows):
                done = steps[row - 1] if row else 0
                last = max(row + 1, int(np.searchsorted(steps, done + CANDIDATES, "right")))
                n = counts[row:last]
                which = np.repeat(np.arange(row, last), n)
                nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
                start = postings[begins[anchor_term[which]] + nth] - offset[which]
                inside = (start >= 0) & (start + width <= len(hashes))
                which, start = which[inside], start[inside]
                inside = text_of[start] == text_of[start + width - 1]
                which, start = which[inside], start[inside]
                wrong = np.zeros(len(start), dtype=np.int64)
                for k in range(width):  # the next rarest list first
                    place = rarest[which, k]
                    wrong += term[start + place] != windows[which, place]
                    keep = wrong <= misses
                    which, start, wrong = which[keep], start[keep], wrong[keep]
                if len(start):
                    found.append(np.stack([start, np.full(len(start), width), items[which]]))
                row = last
    if not found:
        return none, none, none
    start, width, item = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, width, item


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of some texts, and where those of each text begin."""
    sizes, hashes = [np.zeros(1, dtype=np.int64)], []
    for _, _, data, offsets in text_slices(texts, HASHED_BYTES):
        words = find_words(data, offsets, ALPHANUMERIC)
        sizes.append(np.diff(words.first))
        hashes.append(words.hash)
    return np.cumsum(np.concatenate(sizes)), np.concatenate(hashes)


def _search(shared, misses: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in batches:
            n_words, spans, items = [], [], []
            for a, b, _, _ in text_slices(batch.column("text")):
                first, hashes = _word_hashes(batch.column("text")[a:b])
                n_words.extend(np.diff(first).tolist())
                start, width, item = find_phrases(first, hashes, phrases, misses)
                own_spans: list[list] = [[] for _ in range(b - a)]
                own_items: list[set] = [set() for _ in range(b - a)]
                text = np.searchsorted(first, start, "right") - 1
                for t, s, w, i in zip(text.tolist(), (start - first[text]).tolist(),
                                      width.tolist(), item.tolist()):
                    runs = own_spans[t]
                    if runs and s <= runs[-1]["until"]:
                        runs[-1]["until"] = max(runs[-1]["until"], s + w)
                    else:
                        runs.append({"from": s, "until": s + w})
                    own_items[t].add(phrases.ids[i])
                spans.extend(own_spans)
                items.extend(sorted(x) for x in own_items)
            span = pa.struct([("from", pa.int64()), ("until", pa.int64())])
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(n_words, pa.int64()),
                 pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "row_key", "n_words", "spans", "items"])
    return run


def _covered(spans: Column) -> Column:
    """Words inside at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))

    def add(acc, s):
        fresh = F.greatest(F.lit(0), s["until"] - F.greatest(s["from"], acc["reach"]))
        return F.struct((acc["n"] + fresh).cast("long").alias("n"),
                        F.greatest(acc["reach"], s["until"]).alias("reach"))
    return F.aggregate(spans, start, add, lambda acc: acc["n"])


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = 10, misses: int = 0,
                   pass_chars: int = PASS_CHARS) -> DataFrame:
    """Occurrences in ``docs`` of every run of ``width`` words of ``items``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other
    columns are ignored.  Words are runs of letters, digits and non-ASCII
    characters, A-Z counting as a-z.  An item with fewer words is one phrase;
    an item or document without words (null, empty) matches nothing.  Returns
    one row per input row: ``doc_id, n_words, n_hit`` (words inside a match),
    ``spans`` (word ranges of the matches), ``items`` (ids as text, sorted; a null
    id counts as the empty id) and ``row_key`` (a hash of ``doc_id`` and ``text``).
    """
    spark = docs.sparkSession
    phrases = items.filter("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").distinct()
    chars = phrases.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-chars // pass_chars))
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, row_key long, n_words long, "
              "spans array<struct<from: long, until: long>>, items array<string>")
    results = []
    for k in range(passes):
        part = phrases.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        shared = spark.sparkContext.broadcast(
            Phrases(part.column("item_id").to_pylist(), part.column("text"), width))
        results.append(texts.mapInArrow(_search(shared, misses), schema))
    found = results[0]
    if passes > 1:
        for other in results[1:]:
            found = found.union(other)
        # equal rows have equal matches: merge the passes once, then repeat
        found = (found.groupBy("doc_id", "row_key", "n_words")
                 .agg(F.array_sort(F.flatten(F.collect_list(F.when(F.size("spans") > 0, F.col("spans")))))
                      .alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list(
                          F.when(F.size("items") > 0, F.col("items")))))).alias("items"),
                      F.count("*").alias("n"))
                 .withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / passes).cast("int")))))
    return found.select("doc_id", "n_words", _covered(F.col("spans")).alias("n_hit"),
                        "spans", "items", "row_key")


def without_phrases(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents, with all their columns, that repeat no phrase of ``items``."""
    hit = written(phrase_matches(docs, items, width).filter("n_hit > 0")
                  .select("row_key").distinct(), "leaks")
    return (docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
            .join(sent_if_small(hit), "row_key", "left_anti").select(*docs.columns))
