"""Packing token ids into rows of equal length by best fit, longest pieces first.

Texts longer than a row are cut into whole rows and a rest, so no token is
lost.  Each piece goes to the open row with the least free space that still
holds it, found by descending a segment tree over free space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.bpe import encoder
from barforge.llm.texts import gather, runs

# Tokens that are packed together.
WINDOW_TOKENS = 4_000_000

PACKED = (
    "input_ids array<int>, cu_seqlens array<int>, position_ids array<int>, "
    "doc_ids array<long>, doc_offsets array<int>"
)


class FreeSpace:
    """Open rows by free space, with a tree that tells which spaces occur."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _mark(self, space: int, there: int) -> None:
        node = space + self.leaves
        self.any[node] = there
        while node > 1:
            node //= 2
            new = self.any[2 * node] | self.any[2 * node + 1]
            if self.any[node] == new:
                break
            self.any[node] = new

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        if len(self.rows[space]) == 1:
            self._mark(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least space of at least ``size``, and its space."""
        node = size + self.leaves
        while not self.any[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.leaves:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        space = node - self.leaves
        row = self.rows[space].pop()
        if not self.rows[space]:
            self._mark(space, 0)
        return row, space


def best_fit(sizes: np.ndarray, width: int) -> np.ndarray:
    """The row of each piece, pieces placed from the longest to the shortest."""
    out, free, rows = np.zeros(len(sizes), np.int64), FreeSpace(width), 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        row, space = free.take(size) or (rows, width)
        rows = max(rows, row + 1)
        out[k] = row
        if space > size:
            free.add(row, space - size)
    return out


def pack_window(doc_ids: np.ndarray, ids: np.ndarray, bounds: np.ndarray, width: int) -> pa.RecordBatch:
    """Rows packed from the texts whose ids lie between ``bounds``."""
    length = np.diff(bounds)
    pieces = -(-length // width)
    owner = np.repeat(np.arange(len(length)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * width
    size = np.minimum(length[owner] - offset, width)
    row = best_fit(size, width)
    order = np.lexsort((-size, row))
    owner, offset, size, row = owner[order], offset[order], size[order], row[order]
    begin = np.searchsorted(row, np.arange(int(row.max(initial=-1)) + 2)).astype(np.int32)
    filled = np.r_[0, np.cumsum(size)]
    cut = filled[begin].astype(np.int32)
    rows = len(begin) - 1
    # Cumulative lengths begin with 0 in every row.
    ends = np.insert(filled[1:] - np.repeat(cut[:-1], np.diff(begin)), begin[:-1], 0)
    listed = pa.ListArray.from_arrays
    columns = [
        listed(cut, gather(ids, bounds[owner] + offset, size)),
        listed(begin + np.arange(rows + 1, dtype=np.int32), ends.astype(np.int32)),
        listed(cut, (np.arange(int(filled[-1])) - np.repeat(filled[:-1], size)).astype(np.int32)),
        listed(begin, pa.array(doc_ids[owner])),
        listed(begin, offset.astype(np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in PACKED.split(", ")])


def pack(docs: DataFrame, ranks: bytes, width: int = 2048) -> DataFrame:
    """Pack the tokens of all texts of ``docs (doc_id, text)`` into rows of at most ``width`` ids.

    A row holds segments of one or more documents: ``cu_seqlens`` are their
    cumulative lengths from 0 on, ``position_ids`` restart at each segment,
    and ``doc_ids`` and ``doc_offsets`` say which tokens of which document a
    segment holds.  Rows are packed within a few million tokens of
    neighbouring documents, so nothing is shuffled.  Null and empty texts
    have no tokens and appear in no row; a null ``doc_id`` becomes -1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(ranks)
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def packed() -> pa.RecordBatch:
            names, ids, lengths = map(np.concatenate, zip(*waiting))
            waiting.clear()
            return pack_window(names, ids, np.r_[0, np.cumsum(lengths)], width)

        for batch in batches:
            for first, last in runs(batch.column(1)):
                ids, bounds = bpe.encode(batch.column(1).slice(first, last - first))
                waiting.append((batch.column(0).slice(first, last - first).to_numpy(), ids, np.diff(bounds)))
                if sum(len(x[1]) for x in waiting) >= WINDOW_TOKENS:
                    yield packed()
        if waiting:
            yield packed()

    source = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, PACKED)
