"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader updates, which keep
a step size of its own for each weight and leave weak ones at zero, and
scores a text as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.texts import find_words, map_texts, text_bytes, windows

BITS = 20
WIDTHS = (1, 2)


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text, repeats included, and where each text's begin.  The first is the intercept."""
    words = find_words(*text_bytes(column))
    rows = len(words.bounds) - 1
    row, found = [np.arange(rows)], [np.zeros(rows, np.uint64)]
    for width in WIDTHS:
        grams, at = windows(words, width)
        row.append(words.row[at])
        found.append(np.maximum(grams >> np.uint64(64 - BITS), np.uint64(1)))
    row = np.concatenate(row)
    order = np.argsort(row, kind="stable")
    return np.concatenate(found)[order].astype(np.int32), np.searchsorted(row[order], np.arange(rows + 1))


def train(examples: list[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 0.3, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights after the given passes over ``(features, label)`` pairs."""
    z, n, w = (np.zeros(1 << BITS) for _ in range(3))
    seen = [(*np.unique(found, return_counts=True), label) for found, label in examples]
    for _ in range(passes):
        for at, count, label in seen:
            x = _scale(count)
            n_at, z_at = n[at], z[at]
            active = np.where(np.abs(z_at) > l1, (np.sign(z_at) * l1 - z_at) / ((1 + np.sqrt(n_at)) / alpha + l2), 0)
            slope = (1 / (1 + np.exp(-np.clip(active @ x, -30, 30))) - label) * x
            z[at] += slope - (np.sqrt(n_at + slope**2) - np.sqrt(n_at)) / alpha * active
            n[at] += slope**2
    used = np.abs(z) > l1
    w[used] = (np.sign(z[used]) * l1 - z[used]) / ((1 + np.sqrt(n[used])) / alpha + l2)
    return w.astype(np.float32)


def _scale(count: np.ndarray) -> np.ndarray:
    """Counts to unit length; the intercept comes first and stays one."""
    x = np.sqrt(count.astype(float))
    x[1:] *= 4 / max(np.sqrt((x[1:] ** 2).sum()), 1)
    return x


def fit(labelled: DataFrame, text: str = "text", label: str = "label") -> np.ndarray:
    """Train on all rows given, in one task; the caller bounds their number.

    Null texts count as empty, and rows without a label are ignored.  Without
    any labelled row all weights are zero, and every text scores one half.
    """
    field = T.StructType([T.StructField("found", T.ArrayType(T.IntegerType()))])

    def make():
        def run(column: pa.Array, _: pa.RecordBatch) -> list:
            found, bounds = features(column)
            return [pa.ListArray.from_arrays(bounds.astype(np.int32), found)]

        return run

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(x.values.to_numpy(), y.as_py()) for batch in batches for y, x in zip(*batch.columns)]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).tobytes()])], names=["weights"])

    found = map_texts(labelled.where(F.col(label).isNotNull()), text, [label], field, make)
    ordered = found.repartition(1).sortWithinPartitions(F.xxhash64("found"), label)
    learned = ordered.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned[0], np.float32) if learned else train([])


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """Add ``score``, the probability of label 1, to the kept columns.  Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        def run(column: pa.Array, _: pa.RecordBatch) -> list:
            found, bounds = features(column)
            sums = np.empty(len(bounds) - 1)
            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                at, count = np.unique(found[a:b], return_counts=True)
                sums[k] = shared.value[at] @ _scale(count)
            return [1 / (1 + np.exp(-np.clip(sums, -30, 30)))]

        return run

    return map_texts(docs, "text", keep, T.StructType([T.StructField("score", T.DoubleType())]), make)
