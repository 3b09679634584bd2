"""Counting quotient filters: compact counters of integer keys that lose nothing.

A key of ``width`` bits is scrambled by an invertible permutation.  Its upper bits,
the quotient, are stored only as a place in the filter; its other bits, the
remainder, are stored in full.  So every key can be read back exactly, and filters
of different shards merge by merging their sorted keys.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ODD = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Layout:
    """``width`` bits a key, ``quotient`` of them given by place; ``blocks`` (a power of
    two) parts of equal key range can be stored and merged apart."""

    width: int
    quotient: int
    blocks: int

    @classmethod
    def of(cls, width: int, quotient: int, blocks: int) -> Layout:
        bits = max(0, (blocks - 1).bit_length())
        if bits >= width or width > 64:
            raise ValueError("keys must be wider than the number of blocks, up to 64 bits")
        return cls(width, min(max(quotient, bits), width - 1), 1 << bits)

    @property
    def rest(self) -> int:
        return self.width - self.quotient

    @property
    def block_shift(self) -> int:
        return self.width - (self.blocks - 1).bit_length()

    def scramble(self, keys: np.ndarray) -> np.ndarray:
        """A permutation of the numbers below ``2 ** width``."""
        mask, half = np.uint64((1 << self.width) - 1), np.uint64(self.width - self.width // 2)
        keys = keys ^ (keys >> half)
        keys = (keys * np.uint64(_ODD)) & mask
        return keys ^ (keys >> half)

    def restore(self, keys: np.ndarray) -> np.ndarray:
        """Undo :meth:`scramble`."""
        mask, half = np.uint64((1 << self.width) - 1), np.uint64(self.width - self.width // 2)
        keys = keys ^ (keys >> half)
        keys = (keys * np.uint64(pow(_ODD, -1, 1 << 64))) & mask
        return keys ^ (keys >> half)


def _pack(numbers: np.ndarray) -> bytes:
    """Mostly small numbers, one byte each; larger ones follow in full."""
    large = numbers >= 255
    small = np.where(large, 255, numbers).astype(np.uint8)
    return small.tobytes() + numbers[large].astype(np.uint64).tobytes()


def _unpack(data: bytes, at: int, n: int) -> tuple[np.ndarray, int]:
    small = np.frombuffer(data, np.uint8, n, at)
    numbers, at = small.astype(np.int64), at + n
    large = np.flatnonzero(small == 255)
    numbers[large] = np.frombuffer(data, np.uint64, len(large), at).astype(np.int64)
    return numbers, at + 8 * len(large)


def to_bytes(keys: np.ndarray, counts: np.ndarray, layout: Layout) -> bytes:
    """Store the sorted, scrambled ``keys`` of one block with their counts."""
    places = 1 << (layout.quotient - (layout.blocks - 1).bit_length())
    quotient = (keys >> np.uint64(layout.rest)).astype(np.int64) & (places - 1)
    size = -(-layout.rest // 8)
    remainder = keys & np.uint64((1 << layout.rest) - 1)
    full = remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    if places > 8 * len(keys):  # few keys: name the places instead of counting each
        head, where = b"\1", quotient.astype("<u4").tobytes()
    else:
        head, where = b"\0", _pack(np.bincount(quotient, minlength=places))
    return head + len(keys).to_bytes(8, "little") + where + full.tobytes() + _pack(counts)


def from_bytes(data: bytes, block: int, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, scrambled keys of a block and their counts."""
    places = 1 << (layout.quotient - (layout.blocks - 1).bit_length())
    n, at = int.from_bytes(data[1:9], "little"), 9
    if data[0]:
        quotient = np.frombuffer(data, "<u4", n, at).astype(np.uint64)
        at += 4 * n
    else:
        runs, at = _unpack(data, at, places)
        quotient = np.repeat(np.arange(places, dtype=np.uint64), runs)
    size = -(-layout.rest // 8)
    full = np.zeros((n, 8), dtype=np.uint8)
    full[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
    counts, _ = _unpack(data, at + n * size, n)
    keys = (quotient << np.uint64(layout.rest)) | full.view("<u8").ravel()
    if layout.blocks > 1:
        keys |= np.uint64(block) << np.uint64(layout.block_shift)
    return keys, counts


def split(keys: np.ndarray, counts: np.ndarray, layout: Layout):
    """``(block, stored filter)`` for every block that has keys; ``keys`` are plain."""
    keys = layout.scramble(keys)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    if layout.blocks == 1:
        if len(keys):
            yield 0, to_bytes(keys, counts, layout)
        return
    block = (keys >> np.uint64(layout.block_shift)).astype(np.int64)
    edges = np.flatnonzero(np.diff(block, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(keys)]):
        yield int(block[a]), to_bytes(keys[a:b], counts[a:b], layout)


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted filter with the summed counts of several."""
    keys = np.concatenate([k for k, _ in filters])
    order = np.argsort(keys, kind="stable")  # merges the sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    counts = np.concatenate([c for _, c in filters])[order]
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts
