"""Removal of repeated bytes against a search over all windows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import repeated_text
from tessera.llm.repeated_text import END, merged_repeats, transform, without_repeats


def plain_removal(rows, width):
    """(kept bytes, removed runs) per row, by looking every window up."""
    first = {}
    last = 1 << 63
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            key = data[i:i + width]
            first[key] = min(first.get(key, last), last if doc is None else doc)
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if first[data[i:i + width]] < (last if doc is None else doc):
                gone[i:i + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc is None, doc, kept, runs))
    return sorted(out)


def odd_texts(draw):
    passages = ["".join(draw.choices("ab cdé", k=draw.randint(30, 140))) for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "x" * 700), (3, "x" * 300 + "y"), (4, "ab" * 400), (None, "ab" * 90),
            (5, "\0" * 60), (6, "\0" * 61), (8, "z" * 49), (9, "z" * 49), (10, "w" * 50), (11, "w" * 50)]
    for i in range(20, 140):
        parts = []
        for _ in range(draw.randint(0, 5)):
            p = draw.choice(passages)
            cut = draw.randint(0, len(p))
            parts += [draw.choice([p, p[cut:], p[:cut], p[:cut] + "#" + p[cut:]]),
                      "".join(draw.choices("ab cdé", k=draw.randint(0, 30)))]
        rows.append((i, "".join(parts)))
    rows += [rows[40], rows[41], (60, rows[62][1]), (None, rows[70][1])]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("size", [4 << 20, 3000])
def test_removal_equals_a_search_over_all_windows(spark, monkeypatch, size):
    monkeypatch.setattr(repeated_text, "GROUPED_BYTES", size)
    monkeypatch.setattr(repeated_text, "MERGED_BYTES", size)
    rows = odd_texts(random.Random(size))
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows],
                                 "doc_id long, text string, kept string, doc int").repartition(5)
    got = sorted((r.doc_id is None, r.doc_id, bytes(r.kept), len(r.spans or ()))
                 for r in without_repeats(docs).collect())
    assert got == plain_removal(rows, 50)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(docs).count() == 0


def test_merged_transforms_find_common_strings():
    draw = random.Random(2)
    strings = ["".join(draw.choices("ab", k=draw.randint(4, 30))).encode() for _ in range(60)]
    docs = np.array([draw.randint(0, 9) for _ in strings])
    shards = [strings[:7], strings[7:30], strings[30:]]
    merged = [transform(np.frombuffer(b"".join(s + bytes([END]) for s in shard), np.uint8))
              for shard in shards]
    string, length = merged_repeats(merged, docs, 4)
    got = sorted((s, len(strings[s]) - n) for s, n in zip(string.tolist(), length.tolist()))
    want = sorted((i, at) for i, s in enumerate(strings) for at in range(len(s) - 3)
                  if any(s[at:at + 4] in t and docs[j] < docs[i] for j, t in enumerate(strings)))
    assert got == want
