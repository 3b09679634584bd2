"""Quality classifier by compression.

Good and bad labelled texts each make a zstandard dictionary.  A text that is
like one of them compresses better with that dictionary, so the difference of
the two compressed sizes, divided by the text's size, tells which class it
resembles.  Logistic regression turns the difference into a probability.

Texts are compressed in pieces, so that the whole of a long text is judged
against the dictionaries and not against its own beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.tables import written

#: Labelled texts of each class that training reads at most.
TRAINING_TEXTS = 3000
DICTIONARY_BYTES = 400_000
#: Bytes that one text gives to a dictionary, or more where texts are few.
SHARE_BYTES = 1500
#: A text's share consists of pieces of about this size from its whole length.
EXCERPT_BYTES = 250
PIECE_BYTES = 1024
LEVEL = 3


@dataclass
class QualityModel:
    """The two dictionaries and the calibration of the size difference."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def scorer(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """Compressors of one process for a model."""

    def __init__(self, model: QualityModel):
        self.weights = model.weights
        self.sides = []
        for content in (model.good, model.bad):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.sides.append(zstandard.ZstdCompressor(
                level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False,
                write_dict_id=False))

    def features(self, text: str | None) -> np.ndarray:
        """Normalised size difference, the density of the text (repeated words
        pack tightly), both in relation to the length, and a constant."""
        data = (text or "").encode("utf-8", "surrogatepass")
        if not data:
            return np.array([0.0] * 6 + [1.0])
        good, bad = (sum(len(side.compress(data[i:i + PIECE_BYTES]))
                         for i in range(0, len(data), PIECE_BYTES)) for side in self.sides)
        difference, length = (bad - good) / (bad + good), np.log1p(len(data)) / 8
        density = good / (len(data) + 20)
        return np.array([difference, difference * length, density, density * density,
                         np.log(density), length, 1.0])

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is good."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -30, 30))))


def _excerpt(text: str, share: int) -> bytes:
    """``share`` bytes of a text, in pieces spread evenly over its length."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= share:
        return data
    pieces = max(1, share // EXCERPT_BYTES)
    size = share // pieces
    return b"".join(data[at:at + size] for at in
                    np.linspace(0, len(data) - size, pieces).astype(int))


def _per_text(texts: DataFrame, hashes: list[int], result, kind: str) -> list:
    """``result(text)`` of the texts with these hashes, in their order.

    Tasks read the whole texts; only the results are collected.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = result()
        for batch in batches:
            yield pa.record_batch([batch.column("h"), pa.array(
                [read(t.as_py()) for t in batch.column("text")],
                pa.binary() if kind == "binary" else pa.list_(pa.float64()))], ["h", "result"])
    chosen = F.broadcast(texts.sparkSession.createDataFrame([(h,) for h in hashes], "h long"))
    rows = (texts.join(chosen, "h", "left_semi").select("h", "text")
            .mapInArrow(run, f"h long, result {kind}").dropDuplicates(["h"]).toArrow())
    found = dict(zip(rows.column("h").to_pylist(), rows.column("result").to_pylist()))
    return [found[h] for h in hashes]


def _dictionary(texts: DataFrame, hashes: list[int]) -> bytes:
    """Equal shares of many texts, up to the dictionary's size."""
    share = max(SHARE_BYTES, DICTIONARY_BYTES // max(1, len(hashes)))
    pieces = _per_text(texts, hashes, lambda: lambda text: _excerpt(text, share), "binary")
    return b"\n".join(pieces)[:DICTIONARY_BYTES] or b"\n" * 8


def _calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_texts(docs: DataFrame, labels: DataFrame,
                   texts_per_class: int = TRAINING_TEXTS) -> DataFrame:
    """``text, quality`` of a bounded number of labelled documents.

    Of each class, the ``texts_per_class`` labels with the smallest id hashes
    are looked up in ``docs``, so the documents themselves are not shuffled.
    """
    ids = labels.select("doc_id", "quality").distinct()
    one, two = (ids.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id")).limit(texts_per_class)
                for q in (1, 0))
    chosen = F.broadcast(one.union(two))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")


def train_quality(labelled: DataFrame, texts_per_class: int = TRAINING_TEXTS) -> QualityModel:
    """Fit a model on ``text, quality`` rows (1 good, 0 bad, others ignored).

    At most ``texts_per_class`` texts of a class are read, whole, those with the
    smallest text hashes; half of them make the dictionary, half the
    calibration.  Equal texts count once.  Without both classes every score is
    the share of good texts, or 0.5 without any.
    """
    labelled = written(labelled.filter(F.length("text") > 0).select(
        "quality", F.xxhash64("text").alias("h"), "text"), "labelled")
    sides = [labelled.filter(F.col("quality") == label) for label in (1, 0)]
    good, bad = ([r.h for r in side.select("h").distinct().orderBy("h").limit(texts_per_class).collect()]
                 for side in sides)
    model = QualityModel(_dictionary(sides[0], good[::2]), _dictionary(sides[1], bad[::2]), np.zeros(7))
    if not good or not bad:
        share = 0.5 if not good and not bad else float(bool(good))
        model.weights[-1] = np.log((share + 1e-3) / (1 - share + 1e-3))
        return model
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def features():
        scorer = shared.value.scorer()
        return lambda text: scorer.features(text).tolist()
    x = [_per_text(side, hashes[1::2] or hashes, features, "array<double>")
         for side, hashes in zip(sides, (good, bad))]
    model.weights = _calibrate(np.array(x[0] + x[1]), np.repeat([1.0, 0.0], [len(x[0]), len(x[1])]))
    return model


def score_quality(docs: DataFrame, model: QualityModel, out_col: str = "score") -> DataFrame:
    """Add ``out_col``, the probability that ``text`` is good, to every row.

    The whole text counts.  Null and empty texts get the model's base rate.  An
    existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop(out_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer()
        for batch in batches:
            scores = [scorer.score(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array(scores, pa.float64())],
                                  [*batch.schema.names, out_col])
    schema = StructType([*rest.schema.fields, StructField(out_col, DoubleType())])
    return rest.mapInArrow(run, schema)
