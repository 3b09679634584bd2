"""Score texts with a smoothed n-gram model run as a backoff automaton.

A state is a context of up to ``order - 1`` words that the training texts hold.
It has an arc for every word seen after it, and a failure arc to the state that
lacks its first word.  A text is read once from left to right: each word takes the
arc of the current state, or failure arcs until a state has one, and the log weights
add up.  A context that was seen ``n`` times trusts its own counts by
``n / (n + prior)`` and its failure arc for the rest, so all words together have
probability 1 in every state.

Every n-gram counts, however large the corpus, and no process holds the model.  Texts
lie in groups of a few megabytes.  Each group sends its n-grams, sorted and packed, to
the task that adds up their range of hashes.  It gets back only how often the others
have each of them, in the same order, since it can name its n-grams again.  From these
it builds the part of the automaton that its texts walk through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import written
from tessera.llm.words import find_words, ngram_hashes, text_slices

#: Weight of a state's failure arc, in occurrences of its context.
PRIOR = 4.0
#: Bytes of text that are counted and scored together (one longer text is alone).
GROUP_BYTES = 8 << 20
#: Bytes of text that one automaton reads (one longer text has its own).
WALK_BYTES = 1 << 18
#: The end of a text counts as a word; it is also the context of the first one.
END = np.uint64(0)


def _token_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word hashes of texts, each text between two ENDs; their places in their
    texts; and where each text begins."""
    for _, _, data, offsets in text_slices(texts, WALK_BYTES):
        words = find_words(data, offsets)
        sizes = np.diff(words.first)
        begin = words.first[:-1] + 2 * np.arange(len(sizes))
        place = np.arange(len(words.hash) + 2 * len(sizes)) - np.repeat(begin, sizes + 2)
        tokens = np.full(len(place), END)
        tokens[(place > 0) & (place <= np.repeat(sizes, sizes + 2))] = words.hash
        yield tokens, place, begin


def _ending(tokens: np.ndarray, length: int) -> np.ndarray:
    """Key of the n-gram of ``length`` words that ends at each token; it means
    nothing where the text has fewer words up to there.

    Keys of words are odd and keep 63 bits of the hash, all others keep 56.
    """
    if length == 1:
        return tokens | np.uint64(1)
    lead = np.zeros(length - 1, dtype=np.uint64)
    grams = ngram_hashes(tokens, length) & ~np.uint64(255)
    return np.concatenate((lead, grams))[:len(tokens)]


def _before(values: np.ndarray) -> np.ndarray:
    """The value of the token before each one."""
    return np.concatenate((values[:1], values[:-1]))


def _pack(*columns: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane, so that their empty upper bytes vanish."""
    planes = np.concatenate(columns).astype(np.uint64)
    return zstandard.compress(planes.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: pa.Scalar, columns: int = 1) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), dtype=np.uint8).reshape(8, -1)
    return np.split(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), columns)


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number groups of neighbouring texts of about GROUP_BYTES."""
    group, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        groups = []
        for text in batch.column("text"):
            length = len(text.as_buffer()) if text.is_valid else 0
            if size and size + length > GROUP_BYTES:
                group, size = group + 1, 0
            size += length
            groups.append(group)
        yield pa.record_batch([*batch.columns, pa.array(groups, pa.int64())],
                              [*batch.schema.names, "group"])


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sums of their counts, and where each given key is among them."""
    keys = np.concatenate([k for k, _ in parts])
    order = np.argsort(keys)
    keys = keys[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    first = np.flatnonzero(new)
    at = np.empty(len(keys), dtype=np.int64)
    at[order] = np.cumsum(new) - 1
    counts = np.concatenate([n for _, n in parts])[order]
    return keys[first], np.add.reduceat(counts, first, dtype=np.uint64), at


def _send_counts(order: int, ranges: int):
    """The n-grams of each group with their training counts, by range of keys."""
    bounds = np.arange(ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)

    def packed(group: int, parts: list) -> pa.RecordBatch:
        keys, counts, _ = _counted(parts)
        edges = [*np.searchsorted(keys, bounds), len(keys)]
        rows = [(i, _pack(np.diff(keys[a:b], prepend=np.uint64(0)), counts[a:b]))
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        return pa.record_batch([pa.array([i for i, _ in rows], pa.int64()),
                                pa.array([group] * len(rows), pa.int64()),
                                pa.array([p for _, p in rows], pa.binary())],
                               ["range", "group", "grams"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts = None, []
        for batch in batches:
            groups = batch.column("group").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                if parts and groups[a] != last:
                    yield packed(last, parts)
                    parts = []
                last, row = int(groups[a]), a
                for tokens, place, begin in _token_runs(batch.column("text")[a:b]):
                    sizes = np.diff(np.append(begin, len(tokens)))
                    teaches = batch.column("teaches")[row:row + len(begin)].to_numpy(
                        zero_copy_only=False)
                    teaches = np.repeat(teaches, sizes).astype(np.uint8)
                    row += len(begin)
                    for length in range(1, order + 1):
                        own = place >= max(1, length - 1)
                        parts.append((_ending(tokens, length)[own], teaches[own]))
        if parts:
            yield packed(last, parts)
    return run


def _add_counts(sent: pa.Table) -> pa.Table:
    """Add up one range of keys; every group learns how often the other groups have each
    of its own.  The first row also holds the number of words and distinct words."""
    parts = [_unpack(p, 2) for p in sent.column("grams")]
    parts = [(np.cumsum(steps, dtype=np.uint64), counts) for steps, counts in parts]
    keys, sums, at = _counted(parts)
    words = (keys & np.uint64(1) == 1) & (sums > 0)
    totals = np.split(sums[at], np.cumsum([len(k) for k, _ in parts[:-1]]))
    rows = [_pack(total - counts) for (_, counts), total in zip(parts, totals)]
    none = [0] * (len(rows) - 1)
    return pa.table([sent.column("range"), sent.column("group"), pa.array(rows, pa.binary()),
                     pa.array([int(sums[words].sum()), *none], pa.int64()),
                     pa.array([int(words.sum()), *none], pa.int64())],
                    ["range", "group", "others", "words", "distinct"])


def _walk(texts: Iterator[list[int]], start: int, size: int, arcs: dict[int, int],
          failures: dict[int, int], weights: list[float], states: list[int]) -> list[float]:
    """Sum of the log weights on the way of each text through the automaton.

    Both kinds of arcs are numbered; ``weights`` and ``states`` hold the weight of each
    and the state to which it leads.
    """
    scores, find = [], arcs.get
    for words in texts:
        state, score = start, 0.0
        for word in words:
            while (arc := find(state * size + word)) is None:
                arc = failures[state]
                score += weights[arc]
                state = states[arc]
            score += weights[arc]
            state = states[arc]
        scores.append(score)
    return scores


def _read_texts(order: int, total: int, distinct: int, prior: float):
    """Build the automaton of a group's texts from their counts and read them."""
    def score(tokens: np.ndarray, place: np.ndarray, begin: np.ndarray,
              at: list[np.ndarray], counts: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        root = len(counts) - 1  # other states are numbered like their n-grams
        at = [np.where(place >= n, a, root) for n, a in enumerate(at)]
        seen = [counts[a] for a in at]
        own = place > 0
        chance = (seen[0] + 1) / (total + distinct + 1)
        base = np.where(own, np.log10(chance), 0.0)
        chances = [chance]
        for n in range(1, order):
            trust = counts[_before(at[n - 1])]
            chances.append(np.where(trust > 0, (seen[n] + prior * chances[-1]) / (trust + prior),
                                    chances[-1]))
        # texts take the arc of the longest context that has one, and fail down to it
        taken = np.zeros(len(tokens), dtype=np.int64)
        for n in range(1, order):
            taken[(seen[n] > 0) & (taken == n - 1)] = n
        next_taken = np.append(np.where(own[1:], taken[1:], order), order)
        ends = [*begin[1:], len(tokens)]
        start = int(at[0][0]) if order > 1 and seen[0][0] > 0 else root

        def walk(whole: bool) -> list[float]:
            """Read the texts with all arcs, or with those only that they should take."""
            arcs: dict[int, int] = {}
            failures: dict[int, int] = {}
            weights: list[float] = []
            states: list[int] = []

            def add(kind: dict[int, int], keys: np.ndarray, chance: np.ndarray, state: np.ndarray) -> None:
                kind.update(zip(keys.tolist(), range(len(weights), len(weights) + len(keys))))
                weights.extend(np.log10(chance).tolist())
                states.extend(state.tolist())

            def once(places: np.ndarray, grams: np.ndarray) -> np.ndarray:
                """Of places with the same n-gram, the last."""
                last[grams[places]] = places
                return places[last[grams[places]] == places]

            known = [np.where(c > 0, a, root) for a, c in zip(at, seen)]
            nowhere = np.full(len(tokens), root)
            for n in range(order):
                there = own & ((seen[n] > 0) | (n == 0)) if whole else own & (taken == n)
                there = once(np.flatnonzero(there), at[n])
                context = _before(at[n - 1]) if n else nowhere
                state = known[min(n, order - 2)] if order > 1 else nowhere
                add(arcs, context[there] * (root + 1) + at[0][there], chances[n][there], state[there])
                if n < order - 1:
                    there = once(np.flatnonzero((seen[n] > 0) & (whole | (next_taken <= n))), at[n])
                    shorter = known[n - 1] if n else nowhere
                    add(failures, at[n][there], prior / (seen[n][there] + prior), shorter[there])
            words = (at[0][a + 1:b].tolist() for a, b in zip(begin, ends))
            return _walk(words, start, root + 1, arcs, failures, weights, states)

        try:
            scores = walk(False)
        except KeyError:  # two n-grams share a hash, and a text took the way of the other
            scores = walk(True)
        sums = [np.add.reduceat(v, begin, dtype=t) for v, t in (
            (own, np.int64), (own & (seen[0] > 0), np.int64), (base, np.float64))]
        return [*sums, np.array(scores)]

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        runs = list(_token_runs(texts.column("text")))
        sizes = np.concatenate([np.diff(np.append(begin, len(tokens))) for tokens, _, begin in runs])
        teaches = np.repeat(texts.column("teaches").to_numpy(), sizes).astype(np.uint8)
        parts, own, row = [], [], 0
        for tokens, place, _ in runs:
            for n in range(order):
                own.append(place >= max(1, n))
                parts.append((_ending(tokens, n + 1), teaches[row:row + len(tokens)] * own[-1]))
            row += len(tokens)
        keys, counts, at = _counted(parts)
        sent = np.zeros(len(keys), dtype=bool)
        sent[at[np.concatenate(own)]] = True
        counts[sent] += np.concatenate([_unpack(p)[0] for p in found.sort_by("range").column("others")])
        at = np.split(at, np.cumsum([len(k) for k, _ in parts[:-1]]))
        counts = np.append(counts, 0).astype(float)  # the root has no context
        last = np.zeros(len(counts), dtype=np.int64)
        columns = [np.concatenate(c) for c in zip(*(
            score(*r, at[i * order:(i + 1) * order], counts, last) for i, r in enumerate(runs)))]
        return pa.table([texts.column("doc_id"), *map(pa.array, columns)],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"]).filter(
            texts.column("scored"))
    return run


def score_texts(docs: DataFrame, training: Column | DataFrame, order: int = 3,
                prior: float = PRIOR) -> DataFrame:
    """Log10 probability of every text under a model of the training texts.

    ``docs`` has ``doc_id, text``; ``training`` is a condition that picks the
    training texts among them, or another table with ``text``; other columns are
    ignored.  Words are runs of anything but white space, A-Z counting as a-z;
    the end of a text is one more word, so a null or empty text has one.
    Returns one row per row of ``docs``: ``doc_id, n_tokens, n_known`` (words that
    occur in training), ``train_tokens``, ``base_score`` (single words, add-one
    smoothing) and ``score`` (n-grams up to ``order``).  Without training texts
    every word has probability 1.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    kind = docs.schema["doc_id"].dataType.simpleString()
    here = isinstance(training, Column)
    rows = docs.select("doc_id", "text", F.coalesce(training if here else F.lit(False), F.lit(False))
                       .alias("teaches"), F.lit(True).alias("scored"))
    if not here:
        rows = rows.unionAll(training.select(F.lit(None).cast(kind), "text", F.lit(True), F.lit(False)))
    texts = written(rows.mapInArrow(
        _group, f"doc_id {kind}, text string, teaches boolean, scored boolean, group long"), "texts")
    ranges = max(1, texts.select("group").distinct().count())
    counts = written(texts.select("text", "teaches", "group").mapInArrow(
        _send_counts(order, ranges), "range long, group long, grams binary")
        .groupBy("range").applyInArrow(
            _add_counts, "range long, group long, others binary, words long, distinct long"), "counts")
    sums = counts.agg(F.coalesce(F.sum("words"), F.lit(0)).alias("total"),
                      F.coalesce(F.sum("distinct"), F.lit(0)).alias("v")).first()
    return texts.groupBy("group").cogroup(
        counts.select("range", "group", "others").groupBy("group")).applyInArrow(
            _read_texts(order, sums.total, sums.v, prior),
            f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(sums.total).cast("long").alias("train_tokens"),
        "base_score", "score")
