"""Vectorised word and n-gram hashing over Arrow text columns.

Texts stay in their Arrow buffer: word boundaries and 64-bit word hashes come
from a few numpy passes over the bytes, so no Python object is made per word.
Equal words have equal hashes in every process and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once (one longer text is handled alone).
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_MIX = np.random.Generator(np.random.PCG64(20)).integers(
    0, 1 << 64, 256, dtype=np.uint64)[_LOWER]
_PLACE_MIX = np.random.Generator(np.random.PCG64(21)).integers(
    0, 1 << 64, 64, dtype=np.uint64) | np.uint64(1)


def _byte_class(separators) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    return inside


#: Words are runs of anything but ASCII white space.
SPACED = _byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = _byte_class([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                            *range(0x7B, 0x80)])


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << int(n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


#: Powers of the hash base (and of its inverse) within a run of bytes; those between the
#: runs of a text are few, so no table as long as the text is kept.
_RUN_BITS = 12
_RUN = 1 << _RUN_BITS


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base % (1 << 64), dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_RUN_UP, _RUN_DOWN = _powers(int(_BASE), _RUN), _powers(int(_INVERSE), _RUN)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: text ``i`` owns words ``first[i]:first[i+1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    data: np.ndarray


def text_slices(texts: pa.Array, size: int = SLICE_BYTES,
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``size`` bytes.

    Yields the first and last row, the run's bytes and its text offsets.  Null
    texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    column = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + n + 1]
    data = (np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None
            and buffers[2].size else np.zeros(0, dtype=np.uint8))
    row = 0
    while row < n:
        last = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        last = min(max(last, row + 1), n)
        yield row, last, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SPACED,
               cuts: np.ndarray | None = None) -> Words:
    """Boundaries and hashes of the words in texts laid end to end in ``data``.

    A-Z counts as a-z.  Words never cross from one text into the next.  ``cuts``, if
    given, marks the bytes at which a new word begins even inside another.
    """
    n = len(data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(np.zeros(len(offsets), dtype=np.int64), none, none,
                     none.astype(np.uint64), data)
    is_word = inside[data]
    edge = np.zeros(n + 1, dtype=bool)
    if cuts is not None:
        edge[:-1] = cuts
    edge[offsets] = True
    before = np.concatenate(([False], is_word[:-1])) & ~edge[:-1]
    start = np.flatnonzero(is_word & ~before)
    after = np.concatenate((is_word[1:], [False])) & ~edge[1:]
    end = np.flatnonzero(is_word & ~after) + 1
    runs = -(-n // _RUN)
    sums = np.zeros(runs * _RUN + 1, dtype=np.uint64)
    for run, power in enumerate(_powers(pow(int(_BASE), _RUN, 1 << 64), runs)):
        part = data[run << _RUN_BITS:(run + 1) << _RUN_BITS]
        terms = sums[(run << _RUN_BITS) + 1:][:len(part)]
        np.take(_BYTE_MIX, part, out=terms, mode="clip")
        terms *= _RUN_UP[:len(part)]
        terms *= power
    np.cumsum(sums, out=sums)
    down = _powers(pow(int(_INVERSE), _RUN, 1 << 64), runs)[start >> _RUN_BITS]
    down *= _RUN_DOWN[start & (_RUN - 1)]
    hashes = mix((sums[end] - sums[start]) * down)
    return Words(np.searchsorted(start, offsets), start, end, hashes, data)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each position.

    The last ``width - 1`` positions of the result are missing; positions
    near the end of a text run into the next one and must be left out by the
    caller.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(count, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _PLACE_MIX[k % 64]
        if width > 1:
            total ^= total >> np.uint64(29)
    return mix(total)


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle, all its words; a text without
    words has none.
    """
    grams = ngram_hashes(words.hash, width)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            ordered = np.sort(grams[a:b - width + 1])
            keep = np.ones(len(ordered), dtype=bool)
            np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
            yield ordered[keep]
        elif b > a:
            yield ngram_hashes(words.hash[a:b], int(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
