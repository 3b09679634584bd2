"""Text probabilities against a plain model with dictionaries.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.language_model import score_texts


def plain_scores(texts, training, prior, order=3):
    """Score by the definition: shorter contexts first, no automaton."""
    counts = collections.Counter()
    rows = [["<end>", *(t or "").lower().split(), "<end>"] for t in texts]
    for row, teaches in zip(rows, training):
        if teaches:
            counts.update(tuple(row[i - n + 1:i + 1]) for n in range(1, order + 1)
                          for i in range(max(1, n - 1), len(row)))
    words = {g: n for g, n in counts.items() if len(g) == 1}
    total, scores = sum(words.values()), []
    for row in rows:
        score = 0.0
        for i in range(1, len(row)):
            chance = (counts[row[i],] + 1) / (total + len(words) + 1)
            for n in range(2, min(order, i + 1) + 1):
                seen = counts[tuple(row[i - n + 1:i])]
                if seen:
                    chance = (counts[tuple(row[i - n + 1:i + 1])] + prior * chance) / (seen + prior)
            score += math.log10(chance)
        scores.append(score)
    return scores, total


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, order):
    draw = random.Random(order)
    texts = [" ".join(draw.choices("abcdefg", k=draw.randint(0, 30))) for _ in range(60)]
    texts += [None, "", "unseen words", "A b  C", texts[0], texts[0], "a " * 5000]
    teaches = [i % 3 != 1 for i in range(len(texts))]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(5)
    want, total = plain_scores(texts, teaches, 2.5, order)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 1, order, 2.5).collect()}
    assert [got[i].score for i in range(len(texts))] == pytest.approx(want)
    assert {r.train_tokens for r in got.values()} == {total}


def test_counts_of_other_groups_take_part(spark):
    # a group of its own for every text: all counts must come from the others
    long = "x" * (language_model.GROUP_BYTES // 2 + 1)
    texts = [f"{long} a b c", f"{long} a b d", f"{long} a b c", f"q {long}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    want, _ = plain_scores(texts, [True, True, False, True], language_model.PRIOR)
    got = score_texts(docs, F.col("doc_id") != 2).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx(want)


def _in_groups(texts, teaches, groups):
    """Counts sent, counts received and scores of each group, without Spark."""
    docs = pa.table({"doc_id": range(len(texts)), "text": texts, "teaches": teaches,
                     "scored": [True] * len(texts), "group": groups})
    sent = pa.Table.from_batches(language_model._send_counts(3, 1)(iter(docs.to_batches())))
    back = language_model._add_counts(sent)
    total, distinct = back["words"][0].as_py(), back["distinct"][0].as_py()
    read = language_model._read_texts(3, total, distinct, language_model.PRIOR)
    tables = [read(docs.filter(np.array(groups) == g), back.filter(np.array(back["group"]) == g))
              for g in sorted(set(groups))]
    return sent, back, pa.concat_tables(tables)["score"].to_pylist()


def test_groups_get_counts_without_the_ngrams():
    # two groups of nearly the same words
    draw = random.Random(1)
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(words, k=200)) for _ in range(100)]
    texts += [t.replace("word7", "word8") for t in texts]
    sent, back, scores = _in_groups(texts, [True] * 200, [0] * 100 + [1] * 100)
    assert scores == pytest.approx(plain_scores(texts, [True] * 200, language_model.PRIOR)[0])
    assert back["others"].nbytes < 0.1 * sent["grams"].nbytes


def test_ngrams_that_share_a_hash_leave_a_way_through(monkeypatch):
    # so few different hashes that unknown n-grams look like known ones
    exact = language_model._ending
    monkeypatch.setattr(language_model, "_ending", lambda tokens, length: exact(tokens, length)
                        & np.uint64(0xFFFFFFFFFFFFFFFF if length == 1 else 0x3FF00))
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randint(0, 400)}" for _ in range(30)) for _ in range(60)]
    _, _, scores = _in_groups(texts, [i % 4 == 0 for i in range(60)], [i // 30 for i in range(60)])
    assert all(math.isfinite(s) and s < 0 for s in scores)
