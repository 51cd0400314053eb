"""Vectorised access to the words of many texts at once.

Texts arrive as Arrow string columns.  They are handled in runs of about one
mebibyte, so memory stays bounded however large a batch is, and every step
works on the bytes of a whole run with NumPy instead of word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_BYTES = 1 << 20
# Rows that Spark hands to Python at once; the usual 10,000 texts take tens of megabytes on both sides.
BATCH_ROWS = 2_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """The words of a run of texts: byte spans, hashes, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def runs(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``RUN_BYTES`` bytes; a longer text is a run of its own."""
    offsets = _buffers(column)[1]
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, "right")) - 1)
        yield first, last
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column and where each text begins; null counts as empty."""
    data, offsets = _buffers(column)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    width = np.dtype(np.int64 if wide else np.int32)
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    found = np.frombuffer(offsets, width, len(column) + 1, column.offset * width.itemsize).astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), found


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes hash alike wherever they lie."""
    powers, inverses = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start])


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    open_, close = edge[:-1].copy(), edge[1:].copy()
    open_[1:] |= ~inside[:-1]
    close[:-1] |= ~inside[1:]
    start, end = np.flatnonzero(inside & open_), np.flatnonzero(inside & close) + 1
    return Words(start, end, hash_spans(data, start, end), np.searchsorted(start, offsets))


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words within a text, and the first word of each."""
    count = len(words.hash) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hash[:count].copy()
    for k in range(1, width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words.hash[k : k + count]
    row = words.row
    first = np.flatnonzero(row[:count] == row[width - 1 :])
    return mix(out[first]), first


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]``, one after the other."""
    begin = np.cumsum(length) - length
    return values[np.repeat(start - begin, length) + np.arange(int(length.sum()))]


def map_texts(
    df: DataFrame, text: str, keep: list[str], fields: T.StructType, make: Callable[[], Callable[[pa.Array, pa.RecordBatch], list]]
) -> DataFrame:
    """Compute columns from a text column, run by run, beside the kept columns.

    ``make`` is called once per task and returns a function from a run of
    texts, and the kept columns of the same rows, to one array per field.
    A kept column that has the name of a field is replaced by it.  The
    session's Arrow batches are limited to ``BATCH_ROWS`` rows from then on.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    keep = [c for c in keep if c not in fields.names]
    source = df.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text}`").cast("string").alias("input text"))
    kinds = source.schema.fields[:-1]
    n = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            column = batch.column(n)
            for first, last in runs(column):
                part = batch.slice(first, last - first)
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in function(part.column(n), part)]
                yield pa.RecordBatch.from_arrays(part.columns[:n] + made, names=[*keep, *fields.names])

    return source.mapInArrow(run, T.StructType([*kinds, *fields.fields]))
