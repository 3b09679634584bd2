"""Adaptive context-mixing range coder for token ids.

A block of ids is cut into lanes that are coded side by side, one id of every
lane per step.  All lanes share one adaptive model:

* order 2: the id that last followed the two ids before,
* order 1: the id that last followed the id before,
* order 0: how often each id has occurred so far.

Each of the first two is trusted as much as it has been right so far at its
present confidence, which mixes the three into one distribution for the range
coder.  Every block starts from an empty model and carries a checksum, so any
block can be read, checked or lost alone.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TIDR"
_HEADER = struct.Struct("<4sIIIIII")  # magic, ids, lanes, alphabet, words, two checksums
LANES = 4096
#: Ids per lane at least, while a block has enough of them.
DEPTH = 256
_EVENT, _ORDER0 = 12, 20  # bits of the choice between the orders, and of order 0
_PAIRS = 1 << 20
_LEVELS = 16
#: Confidence after a wrong guess (first half) and after a right one.
_NEXT_LEVEL = np.concatenate((np.arange(_LEVELS) >> 1,
                              np.minimum(np.arange(_LEVELS) + 1, _LEVELS - 1)))
_U = np.uint64
_LOW40, _MIN_RANGE = _U((1 << 40) - 1), _U(1 << 40)


class CorruptBlock(ValueError):
    """A block whose bytes or ids do not match its checksums."""


class _Model:
    """The shared predictions; coder and decoder update it alike.

    The tables of order 1 and 2 hold, per context, the id guessed and in the low
    bits how far it is trusted.  Id counts and hit rates are brought up to date
    whenever the block has grown by an eighth.
    """

    def __init__(self, lanes: int, alphabet: int):
        self.last = np.zeros(lanes, dtype=np.int64)
        self.older = np.zeros(lanes, dtype=np.int64)
        self.seen = np.zeros(alphabet, dtype=np.int64)
        self.coded, self.refresh_at = 0, 0
        self.tables = [np.zeros(alphabet, dtype=np.int64), np.zeros(_PAIRS, dtype=np.int64)]
        self.right = np.ones((2, _LEVELS))
        self.tried = np.full((2, _LEVELS), 4.0)
        self.new_ids: list[np.ndarray] = []
        self.outcomes: tuple[list[np.ndarray], ...] = ([], [])

    def _refresh(self) -> None:
        if self.new_ids:
            self.seen += np.bincount(np.concatenate(self.new_ids), minlength=len(self.seen))
            for k in (0, 1):
                n = np.bincount(np.concatenate(self.outcomes[k]), minlength=2 * _LEVELS)
                self.right[k] += n[_LEVELS:]
                self.tried[k] += n[_LEVELS:] + n[:_LEVELS]
                self.outcomes[k].clear()
            self.new_ids.clear()
        whole = 1 << _EVENT
        two, one = (np.clip((self.right[k] / self.tried[k] * whole).astype(np.int64), 1, whole - 3)
                    for k in (1, 0))
        self.part2 = two
        # shares of order 1 for every pair of confidences
        left = whole - two[:, None]
        self.part1 = np.clip(left * one[None, :] >> _EVENT, 1, left - 1).ravel()
        room = (1 << _ORDER0) - len(self.seen)
        self.size = 1 + self.seen * room // max(1, self.coded)
        self.size[0] += (1 << _ORDER0) - int(self.size.sum())
        self.start = np.cumsum(self.size) - self.size
        self.slots = None
        self.refresh_at = self.coded + max(len(self.last), self.coded // 8)

    def predict(self) -> tuple[np.ndarray, ...]:
        """Guesses of order 2 and 1, and the shares of the three orders."""
        if self.coded >= self.refresh_at:
            self._refresh()
        self.context = (self.last, (self.older * 40503 + self.last * 65599) & (_PAIRS - 1))
        self.entry = tuple(t[c] for t, c in zip(self.tables, self.context))
        self.guess = tuple(e >> 4 for e in self.entry)
        self.level = tuple(e & 15 for e in self.entry)
        part2 = self.part2[self.level[1]]
        part1 = self.part1[(self.level[1] << 4) | self.level[0]]
        part1 *= self.guess[0] != self.guess[1]
        return self.guess[1], self.guess[0], part2, part1, (1 << _EVENT) - part2 - part1

    def slot_ids(self) -> np.ndarray:
        """The id of every value of the order-0 range."""
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.size)), self.size)
        return self.slots

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            hit, level = self.guess[k] == ids, self.level[k]
            guess = np.where(hit | (level > 1), self.guess[k], ids) << 4
            self.tables[k][self.context[k]] = guess | _NEXT_LEVEL[(hit * _LEVELS) | level]
            self.outcomes[k].append((hit * _LEVELS) | level)
        self.new_ids.append(ids)
        self.coded += len(ids)
        self.older, self.last = self.last, ids


def _moving(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose top 16 bits are settled, or whose range is too small and is
    cut so that they are."""
    settled = ((low ^ (low + width)) >> _U(48)) == 0
    small = ~settled & (width < _MIN_RANGE)
    width[small] = (_U(0) - low[small]) & _LOW40
    return np.flatnonzero(settled | small)


def encode_ids(ids: np.ndarray) -> bytes:
    """Pack non-negative ids below 2**19 into one block."""
    ids = np.ascontiguousarray(ids, dtype=np.int64)
    n = len(ids)
    if n and (ids.min() < 0 or ids.max() >= 1 << (_ORDER0 - 1)):
        raise ValueError("ids must be in 0 .. 2**19 - 1")
    lanes = min(LANES, max(1, n // DEPTH))
    steps = -(-n // lanes)
    alphabet = int(ids.max()) + 1 if n else 1
    table = np.zeros(lanes * steps, dtype=np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = _Model(lanes, alphabet)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, ~_U(0))
    who, what = [], []
    for row in table:
        two, one, part2, part1, part0 = model.predict()
        first, second = row == two, row == one
        begin = np.where(first, 0, np.where(
            second, part2 << _ORDER0, ((part2 + part1) << _ORDER0) + part0 * model.start[row]))
        size = np.where(first, part2 << _ORDER0, np.where(
            second, part1 << _ORDER0, part0 * model.size[row]))
        unit = width >> _U(_EVENT + _ORDER0)
        low += unit * begin.astype(_U)
        width = unit * size.astype(_U)
        while len(go := _moving(low, width)):
            who.append(go)
            what.append((low[go] >> _U(48)).astype("<u2"))
            low[go] <<= _U(16)
            width[go] <<= _U(16)
        model.learn(row)
    for shift in (48, 32, 16, 0):
        who.append(np.arange(lanes))
        what.append(((low >> _U(shift)) & _U(0xFFFF)).astype("<u2"))
    lane = np.concatenate(who)
    words = np.concatenate(what)[np.argsort(lane, kind="stable")]
    body = np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + words.tobytes()
    return _HEADER.pack(MAGIC, n, lanes, alphabet, len(words), zlib.crc32(ids.astype("<u4")),
                        zlib.crc32(body)) + body


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; raises :class:`CorruptBlock` when it is damaged."""
    if len(block) < _HEADER.size or block[:4] != MAGIC:
        raise CorruptBlock("not a block of token ids")
    _, n, lanes, alphabet, n_words, ids_sum, body_sum = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size:]
    if len(body) != 4 * lanes + 2 * n_words or zlib.crc32(body) != body_sum:
        raise CorruptBlock("the block's bytes do not match their checksum")
    lengths = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate((np.frombuffer(body, "<u2", n_words, 4 * lanes).astype(_U),
                            np.zeros(8, dtype=_U)))
    at = np.cumsum(lengths) - lengths
    code = np.zeros(lanes, dtype=_U)
    for _ in range(4):
        code = (code << _U(16)) | words[at]
        at += 1
    steps = -(-n // lanes)
    out = np.empty((steps, lanes), dtype=np.int64)
    model = _Model(lanes, alphabet)
    low, width = np.zeros(lanes, dtype=_U), np.full(lanes, ~_U(0))
    top = _U((1 << (_EVENT + _ORDER0)) - 1)
    for step in range(steps):
        two, one, part2, part1, part0 = model.predict()
        unit = width >> _U(_EVENT + _ORDER0)
        value = np.minimum((code - low) // unit, top).astype(np.int64)
        event = value >> _ORDER0
        first, second = event < part2, event < part2 + part1
        inner = np.clip((value - ((part2 + part1) << _ORDER0)) // part0, 0, (1 << _ORDER0) - 1)
        row = np.where(first, two, np.where(second, one, model.slot_ids()[inner]))
        begin = np.where(first, 0, np.where(
            second, part2 << _ORDER0, ((part2 + part1) << _ORDER0) + part0 * model.start[row]))
        size = np.where(first, part2 << _ORDER0, np.where(
            second, part1 << _ORDER0, part0 * model.size[row]))
        low += unit * begin.astype(_U)
        width = unit * size.astype(_U)
        while len(go := _moving(low, width)):
            low[go] <<= _U(16)
            width[go] <<= _U(16)
            code[go] = (code[go] << _U(16)) | words[np.minimum(at[go], n_words)]
            at[go] += 1
        out[step] = row
        model.learn(row)
    ids = np.ascontiguousarray(out.T).reshape(-1)[:n]
    if zlib.crc32(ids.astype("<u4")) != ids_sum:
        raise CorruptBlock("the decoded ids do not match their checksum")
    return ids
