"""Phrase mining against plain counters, and exactness of the filters.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import quotient_filter as Q
from tessera.llm.collocations import _code_texts, collocations
from tessera.llm.tables import written


def plain_collocations(rows, least, top, longest=5):
    counts = collections.defaultdict(collections.Counter)
    total = collections.Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if 2 <= len(p) and a >= least}
        within = set()
        for p, a in kept.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p) and f[p[i:j]] == a:
                        within.add(p[i:j])
        scored = []
        for p, a in kept.items():
            if p not in within:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k)
                               for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -s))
    return sorted(out)


@pytest.mark.parametrize("merged_words", [4_000_000, 900])
def test_collocations_equal_plain_counters(spark, monkeypatch, merged_words):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "é", "ß", "x" * 300, " ", "\x00"]
    phrases = ["New york city", "as  well\tas", "a b c d e f", "in. spite of", "out\nof date"]
    rows = [(None, "en"), ("", None), (" \t. ,", "en"), ("one", None), ("a b " * 3000, "en")]
    for _ in range(300):
        words = draw.choices(vocabulary, k=draw.randint(1, 60)) + draw.choices(phrases, k=3)
        draw.shuffle(words)
        rows.append(("".join(w + draw.choice(["  ", " ", " ", ", ", "! "]) for w in words),
                     draw.choice(["en", "fr", None, "und"])))
    rows += rows[10:14]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows],
                                 "text string, lang string, part long, word string").repartition(3)
    monkeypatch.setattr("tessera.llm.collocations.MERGED_WORDS", merged_words)
    got = collocations(docs, least=8, top=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 8, 40)


def test_numbers_of_a_shard_are_never_gathered_in_one_row(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return written(df, name)

    monkeypatch.setattr("tessera.llm.collocations.written", recorded)
    docs = spark.createDataFrame([("a b c " * 9, "en"), ("rare words", "en")], "text string, lang string")
    assert collocations(docs, least=8).count()
    assert plans and not [p for p in plans if "collect_list" in p]


def test_pages_of_long_rows_stay_short(spark):
    table = written(spark.range(0, 8, 1, 1).select(F.expr("repeat(uuid(), 60000)").alias("long")), "long")
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(table.inputFiles()[0])
    file = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    try:
        blocks = list(file.getFooter().getBlocks())
        assert sum(file.readOffsetIndex(b.getColumns()[0]).getPageCount() for b in blocks) == 8
    finally:
        file.close()


def test_no_words_give_no_phrases(spark):
    docs = spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width,quotient,blocks", [(2, 1, 1), (13, 5, 4), (40, 12, 8), (62, 19, 1), (64, 19, 64)])
def test_filters_keep_every_key_and_count(width, quotient, blocks):
    layout = Q.Layout.of(width, quotient, blocks)
    draw = np.random.default_rng(width)
    truth, stored = collections.Counter(), collections.defaultdict(list)
    for _ in range(3):
        keys = np.unique(draw.integers(0, 1 << width, 500, dtype=np.uint64))
        counts = draw.choice([1, 2, 254, 255, 256, 10**12], len(keys))
        truth.update(dict(zip(keys.tolist(), counts.tolist())))
        for block, data in Q.split(keys, counts, layout):
            stored[block].append(Q.from_bytes(data, block, layout))
    got = {}
    for filters in stored.values():
        keys, counts = Q.merge(filters)
        got |= dict(zip(layout.restore(keys).tolist(), counts.tolist()))
    assert got == truth


def test_words_of_a_shard_are_kept_in_lower_case():
    batch = pa.record_batch([pa.array(["The ÄB the[Z", "", None]), pa.array(["en", "en", "de"])],
                            ["text", "lang"])
    rows = pa.Table.from_batches(_code_texts(iter([batch]))).to_pylist()
    assert {(r["word"], r["n"]) for r in rows if r["word"]} == {("the", 1), ("Äb", 1), ("the[z", 1)}
