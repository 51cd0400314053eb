"""Byte-level BPE encoding and decoding without regular expressions.

A text is split into pieces before merging: an optional space with a run of
letters, digits or other characters, white space, and English contractions.
The split is a finite automaton over character classes.  Each character is a
function from state to state, and such functions compose associatively, so
the automaton runs over all rows of a character matrix at once: first the
composed function of each row, then, from the now known entry states, every
position.  Pieces are merged by rank once and kept in a bounded cache.
"""

from __future__ import annotations

import base64
import unicodedata
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.texts import gather, map_texts, text_bytes

# Distinct pieces whose merges a task remembers.
CACHED_PIECES = 400_000
# Bytes from which a piece is merged by itself.
LONG_PIECE = 256
_NEVER = (1 << 31) - 1
# Length of the rows that the automaton runs over side by side.
ROW = 512

LETTER, NUMBER, OTHER, WHITE = range(4)
# Characters as the automaton reads them: white space says what follows it,
# an apostrophe how many letters of a contraction follow.
_SHORT, _LONG, _WHITE_INSIDE, _SPACE_LAST, _WHITE_LAST = range(3, 8)
# What the current piece is: closed, a run of one class, white space, a space
# that the next run joins, a contraction with one or two letters to come.
_CLOSED, _LETTERS, _NUMBERS, _OTHERS, _WHITES, _JOINING, _ONE_MORE, _TWO_MORE = range(8)
# White space that is not a separator in Unicode's general categories.
_CONTROL_SPACE = "\t\n\v\f\r\x85"


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    out = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LNZ":
            out[point] = LETTER if kind == "L" else NUMBER if kind == "N" else WHITE
    out[[ord(c) for c in _CONTROL_SPACE]] = WHITE
    return out


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by 8 * symbol + state.

    Symbols from 8 on are the same characters at the start of a text, where
    the state before does not matter.
    """
    goes, begins = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    runs = {LETTER: _LETTERS, NUMBER: _NUMBERS, OTHER: _OTHERS, _SHORT: _OTHERS, _LONG: _OTHERS}
    alone = runs | {_SHORT: _ONE_MORE, _LONG: _TWO_MORE}
    for symbol in range(8):
        for state in range(8):
            if symbol in runs:
                joined = state in (runs[symbol], _JOINING)
                goes[symbol, state] = runs[symbol] if joined else alone[symbol]
                begins[symbol, state] = not joined
            elif symbol == _WHITE_INSIDE:
                goes[symbol, state], begins[symbol, state] = _WHITES, state != _WHITES
            else:
                goes[symbol, state] = _JOINING if symbol == _SPACE_LAST else _CLOSED
    goes[LETTER, [_TWO_MORE, _ONE_MORE]] = _ONE_MORE, _CLOSED
    begins[LETTER, [_TWO_MORE, _ONE_MORE]] = False
    goes[8:] = goes[:8, :1]
    return goes.ravel(), begins.ravel()


def _symbols(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    kind = character_classes()[points]
    last = np.zeros(len(points) + 1, bool)
    last[starts] = True
    ahead = np.r_[kind[1:] == WHITE, True] | last[1:]
    out = kind.copy()
    white = np.flatnonzero(kind == WHITE)
    out[white] = np.where(ahead[white], _WHITE_INSIDE, np.where(points[white] == 32, _SPACE_LAST, _WHITE_LAST))
    quote = np.flatnonzero(points == ord("'"))
    quote = quote[~last[quote + 1]]
    one = points[quote + 1]
    out[quote[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
    quote = quote[~last[quote + 2]] if len(quote) and quote[-1] + 2 < len(last) else quote[:-1][~last[quote[:-1] + 2]]
    pair = points[quote + 1].astype(np.int64) << 21 | points[quote + 2]
    out[quote[np.isin(pair, [ord(a) << 21 | ord(b) for a, b in ("re", "ve", "ll")])]] = _LONG
    out[starts[starts < len(points)]] |= 8
    return out


def piece_starts(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin, given all code points and where each text begins."""
    goes, begins = _automaton()
    size = len(points)
    rows = -(-size // ROW)
    table = np.zeros(rows * ROW, np.uint8)
    table[:size] = _symbols(points, starts)
    table = (table.reshape(rows, ROW).T * 8).astype(np.uint8)
    whole = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))
    for symbol in table:
        whole = goes.take(symbol[:, None] + whole)
    state, entry = 0, np.zeros(rows, np.uint8)
    for row, function in enumerate(whole.tolist()):
        entry[row] = state
        state = function[state]
    found = np.empty((ROW, rows), bool)
    for k, symbol in enumerate(table):
        at = symbol + entry
        found[k] = begins.take(at)
        entry = goes.take(at)
    return np.flatnonzero(found.T.ravel()[:size])


class ByteBPE:
    """Encoder and decoder for the ranks of one vocabulary file."""

    def __init__(self, content: bytes):
        pairs = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = sorted(self.ranks.items(), key=lambda x: x[1])
        size = tokens[-1][1] + 1
        self.length = np.zeros(size, np.int64)
        self.length[[rank for _, rank in tokens]] = [len(token) for token, _ in tokens]
        self.start = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(token for token, _ in tokens), np.uint8)
        self.table: dict[tuple[int, int], int] = {}
        self.single = np.full(256, -1, np.int32)
        for byte in range(256):
            self.single[byte] = self.ranks[bytes([byte])]
        halves = [
            (self.ranks[token[:k]] << 32 | self.ranks[token[k:]], rank)
            for token, rank in tokens
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        ]
        self.pairs, self.merged = np.array(sorted(halves), np.int64).reshape(-1, 2).T.copy()
        self._forget()

    def _forget(self) -> None:
        self.known = _Pieces()
        self.ids, self.first = array("i"), array("q", [0])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair of neighbours merges to, or ``_NEVER``."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[list[int]]:
        """Merge the neighbours of lowest rank in every piece until none can be merged.

        All pieces take a step at once: the lowest pair of each is found by
        a grouped minimum, and only the pairs beside it are ranked again.
        """
        out: list[list[int]] = [[]] * len(pieces)
        ids = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        size = np.array([len(x) for x in pieces], np.int64)
        row = np.arange(len(pieces))
        cost = np.r_[self._rank(ids[:-1], ids[1:]), _NEVER]
        cost[np.cumsum(size) - 1] = _NEVER
        while len(row):
            start = np.cumsum(size) - size
            low = np.minimum.reduceat(cost << 32 | np.arange(len(cost)), start)
            done = low >> 32 == _NEVER
            if done.any():
                for k in np.flatnonzero(done).tolist():
                    out[row[k]] = ids[start[k] : start[k] + size[k]].tolist()
                left = np.repeat(~done, size)
                ids, cost, row, size = ids[left], cost[left], row[~done], size[~done]
                continue
            at = low & 0xFFFFFFFF
            ids[at] = low >> 32
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            more = at + 2 < start + size
            cost[at] = _NEVER
            cost[at[more]] = self._rank(ids[at[more]], ids[at[more] + 2])
            before = at[at > start]
            cost[before - 1] = self._rank(ids[before - 1], ids[before])
            ids, cost, size = ids[stay], cost[stay], size - 1
        return out

    def merge_long(self, piece: bytes) -> list[int]:
        """The same for one long piece, by a heap of its pairs."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        ahead, behind = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        table = self._long_pairs()
        heap = [(table[pair], k, *pair) for k, pair in enumerate(zip(ids, ids[1:])) if pair in table]
        heapify(heap)
        while heap:
            rank, k, left, right = heappop(heap)
            other = ahead[k]
            if ids[k] != left or other >= len(ids) or ids[other] != right:
                continue
            ids[k], ids[other] = rank, -1
            ahead[k] = after = ahead[other]
            if after < len(ids):
                behind[after] = k
            for a, b in ((behind[k], k), (k, after)):
                if a >= 0 and b < len(ids) and (ids[a], ids[b]) in table:
                    heappush(heap, (table[ids[a], ids[b]], a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def _long_pairs(self) -> dict[tuple[int, int], int]:
        if not self.table:
            left, right = (self.pairs >> 32).tolist(), (self.pairs & 0xFFFFFFFF).tolist()
            self.table = dict(zip(zip(left, right), self.merged.tolist()))
        return self.table

    def _learn(self) -> None:
        """Merge the pieces met for the first time and add them to the table."""
        pieces, self.known.fresh = self.known.fresh, []
        short = [k for k, x in enumerate(pieces) if len(x) <= LONG_PIECE and x not in self.ranks]
        merged = dict(zip(short, self.merge([pieces[k] for k in short]))) if short else {}
        for k, piece in enumerate(pieces):
            ids = [self.ranks[piece]] if piece in self.ranks else merged[k] if k in merged else self.merge_long(piece)
            self.ids.extend(ids)
            self.first.append(len(self.ids))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, and where the ids of each text begin."""
        data, offsets = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        characters = np.flatnonzero((data & 0xC0) != 0x80)
        at = characters[piece_starts(points, np.searchsorted(characters, offsets))]
        if len(self.known) > CACHED_PIECES:
            self._forget()
        # Each distinct piece of the run is looked up once.
        buffers = [None, pa.py_buffer(np.r_[at, len(data)]), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(at), buffers).dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        piece = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        self._learn()
        first = np.frombuffer(self.first, np.int64)
        count = first[piece + 1] - first[piece]
        ids = gather(np.frombuffer(self.ids, np.int32), first[piece], count)
        return ids, np.r_[0, np.cumsum(count)][np.searchsorted(at, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for."""
        return gather(self.bytes, self.start[ids], self.length[ids])


class _Pieces(dict):
    """Piece to its number in the encoder's table; unknown pieces get the next number and wait to be merged."""

    def __init__(self):
        self.fresh: list[bytes] = []

    def __missing__(self, piece: bytes) -> int:
        self.fresh.append(piece)
        self[piece] = number = len(self)
        return number


def read_ranks(path: str) -> bytes:
    """A vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(content: bytes) -> ByteBPE:
    """One encoder for each vocabulary and process, so tasks share its cache."""
    return ByteBPE(content)


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the tokens of each text, and ``ends``, the byte offset at which each token ends.

    Null texts count as empty and have no tokens.  ``keep`` names the
    columns to keep, all by default; one named like a new column is replaced.
    """

    def make():
        bpe = encoder(ranks)

        def run(column: pa.Array, _: pa.RecordBatch) -> list:
            ids, bounds = bpe.encode(column)
            total = np.r_[0, np.cumsum(bpe.length[ids])]
            ends = total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds))
            at = bounds.astype(np.int32)
            return [pa.ListArray.from_arrays(at, ids), pa.ListArray.from_arrays(at, ends.astype(np.int32))]

        return run

    fields = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "ends")]
    return map_texts(docs, text, docs.columns if keep is None else keep, T.StructType(fields), make)


def decode(docs: DataFrame, ranks: bytes, keep: list[str]) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids``, which ``ends`` cuts into documents' own slices.

    Null ``ids`` count as none.
    """
    keep = [c for c in keep if c != "decoded"]
    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.coalesce("ids", F.array().cast("array<int>")).alias("input ids"))

    def run(batches):
        bpe = encoder(ranks)
        for batch in batches:
            lists = batch.column(len(keep))
            bounds = lists.offsets.to_numpy()
            for first in range(0, len(lists), 256):
                last = min(first + 256, len(lists))
                ids = lists.values.slice(bounds[first], bounds[last] - bounds[first]).to_numpy()
                data = bpe.decode(ids)
                at = np.r_[0, np.cumsum(bpe.length[ids])][bounds[first : last + 1] - bounds[first]].astype(np.int32)
                made = pa.Array.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(at), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns[:-1], made], names=[*keep, "decoded"])

    return source.mapInArrow(run, T.StructType([*source.schema.fields[:-1], T.StructField("decoded", T.BinaryType())]))
