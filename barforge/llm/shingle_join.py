"""Exact similarity join of texts by the Jaccard overlap of their word shingles.

Shingles are hashed into groups, and a text becomes the vector of its group
counts.  The sum of the coordinate-wise minima of two vectors bounds the
overlap of their sets from above, so an R-tree over the vectors leaves few
pairs to verify on the sets themselves.

Bringing possible partners together is exact as well, in two steps:

1. A text of which too many shingles occur nowhere else can't reach the
   threshold with any other and drops out.  Most texts do.
2. The shingles of the others are ordered from rare to common.  Two linked
   sets of which each has to share ``k`` of its ``n`` shingles have one in common
   among the ``n - k + 1`` rarest of both.  Texts that share one of their rarest form
   a cluster, and each cluster is searched with an R-tree.  Passages that
   many texts quote come last in the order and don't tie clusters together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.components import connected_components
from barforge.llm.store import keep
from barforge.llm.texts import LOWER, find_words, map_texts, mix, runs, text_bytes, windows

# Coordinates of a text's count vector, and children of an R-tree node.
COORDINATES = 64
FANOUT = 16
# Shingles that one search task holds of either side; larger clusters are searched block against block.
BLOCK_SHINGLES = 4_000_000
# Shingles of all texts that one task compares to find those that occur once.
SLICE_SHINGLES = 4_000_000
# Texts found by a broadcast of their ids up to this many; beyond, by a join that Spark plans by size.
BROADCAST_ROWS = 1_000_000

_SETS = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.LongType())])
_MEMBERS = T.StructType([T.StructField("members", T.ArrayType(T.LongType()))])


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, ASCII letters in lower case.

    A text with fewer than ``width`` words has its whole word sequence as
    its one shingle; a text without words has none.
    """
    data, offsets = text_bytes(column)
    words = find_words(LOWER[data], offsets)
    found, first = windows(words, width)
    bounds = np.searchsorted(first, words.bounds)
    out = []
    for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a < b:
            out.append(np.unique(found[a:b]))
            continue
        few = words.hash[words.bounds[row] : words.bounds[row + 1]]
        whole = np.uint64(len(few))
        for x in few:
            whole = mix(np.array([whole ^ x]))[0]
        out.append(np.full(int(len(few) > 0), whole, np.uint64))
    return out


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys, and 0 is no set's key."""
    sums = np.array([x.sum(dtype=np.uint64) + np.uint64(len(x)) for x in sets], np.uint64)
    return np.maximum(mix(sums), np.uint64(1))


def _describe(width: int):
    def run(column: pa.Array, _: pa.RecordBatch) -> list:
        sets = shingle_sets(column, width)
        sizes = np.array([len(x) for x in sets], np.int64)
        return [sizes, pa.array(set_keys(sets).view(np.int64), mask=sizes == 0)]

    return run


def _members(width: int):
    def run(column: pa.Array, _: pa.RecordBatch) -> list:
        sets = shingle_sets(column, width)
        offsets = np.cumsum([0, *(len(x) for x in sets)]).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))]

    return run


def unique_shingles(docs: DataFrame, width: int, slices: int) -> DataFrame:
    """``(set_key, n_unique)``: how many shingles of a text occur in no other row, at least.

    Each task deals the shingles of a run of texts to slices by their hash,
    six bytes for each: the other half of the hash and the place of its owner in a list.
    One that several texts of the run hold is sent once, without an owner,
    so a passage that everyone quotes doesn't fill a slice.  Hashes that
    collide only make shingles look less unique than they are.  A slice's
    counts are packed as well, as most texts have shingles in most slices.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(0)):
                sets = shingle_sets(batch.column(0).slice(first, last - first), width)
                keys = np.repeat(set_keys(sets), [len(x) for x in sets])
                found, at, times = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
                owner = np.where(times == 1, keys[at], 0)
                part = ((found >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)
                cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
                rows = [(a, min(a + 65_536, b)) for x, b in zip(cuts, [*cuts[1:], len(part)]) for a in range(x, b, 65_536)]
                lists = [np.unique(owner[a:b], return_inverse=True) for a, b in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([int(part[a]) for a, _ in rows], pa.int32()),
                        pa.array([found[a:b].astype(np.uint32).tobytes() for a, b in rows], pa.binary()),
                        pa.array([place.astype(np.uint16).tobytes() for _, place in lists], pa.binary()),
                        pa.array([owners.tobytes() for owners, _ in lists], pa.binary()),
                    ],
                    names=["slice", "hashes", "places", "owners"],
                )

    def count(table: pa.Table) -> pa.Table:
        hashes = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["hashes"]])
        lists = zip(table["owners"], table["places"])
        owner = np.concatenate([np.frombuffer(o.as_py(), np.uint64)[np.frombuffer(p.as_py(), np.uint16)] for o, p in lists])
        _, at, times = np.unique(hashes, return_index=True, return_counts=True)
        single = owner[at[times == 1]]
        keys, n = np.unique(single[single != 0], return_counts=True)
        part = (((keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.zeros(0, np.int64)
        return pa.table(
            {
                "part": part[cuts],
                "keys": pa.array([x.tobytes() for x in np.split(keys, cuts[1:])] if len(cuts) else [], pa.binary()),
                "counts": pa.array([x.astype(np.uint32).tobytes() for x in np.split(n, cuts[1:])] if len(cuts) else [], pa.binary()),
            }
        )

    def total(table: pa.Table) -> pa.Table:
        keys, counts = (np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[c]]) for c, kind in (("keys", np.uint64), ("counts", np.uint32)))
        found, place = np.unique(keys, return_inverse=True)
        return pa.table({"set_key": found.view(np.int64), "n_unique": np.bincount(place, counts).astype(np.int64)})

    dealt = docs.select("text").mapInArrow(deal, "slice int, hashes binary, places binary, owners binary")
    counted = dealt.groupBy("slice").applyInArrow(count, "part int, keys binary, counts binary")
    return counted.groupBy("part").applyInArrow(total, "set_key long, n_unique long")


class CountTree:
    """An R-tree over the group counts of shingle sets, packed from the leaves up."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(x) for x in sets], np.int64)
        self.points = count_vectors(sets)
        self.order = np.empty(0, np.int64)
        if sets:
            self.order = np.concatenate(list(self._pack(np.arange(len(sets)))))
        top, small, large = self.points[self.order], self.size[self.order], self.size[self.order]
        self.levels = [(top, small, large)]
        while len(top) > FANOUT:
            cut = np.arange(0, len(top), FANOUT)
            top, small, large = (
                np.maximum.reduceat(top, cut),
                np.minimum.reduceat(small, cut),
                np.maximum.reduceat(large, cut),
            )
            self.levels.append((top, small, large))

    def _pack(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Halve the points along their widest coordinate until they fill one leaf."""
        if len(rows) <= FANOUT:
            yield rows
            return
        wide = int(np.argmax(np.ptp(self.points[rows], axis=0)))
        rows = rows[np.argsort(self.points[rows, wide], kind="stable")]
        half = FANOUT * ceil(len(rows) / FANOUT / 2)
        yield from self._pack(rows[:half])
        yield from self._pack(rows[half:])

    def search(self, point: np.ndarray, size: int, percent: int, wanted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Those of the ``wanted`` rows whose set may reach ``percent`` Jaccard overlap with a set of this vector and size."""
        alive = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, small, large = self.levels[depth]
            if not depth:
                alive = alive[wanted(self.order[alive])]
            bound = np.minimum(top[alive], point).sum(1)
            least = np.maximum(small[alive], -(-percent * size // 100))
            fits = (bound * (100 + percent) >= percent * (size + least)) & (large[alive] >= least)
            alive = alive[fits & (small[alive] * percent <= 100 * size)]
            if depth:
                alive = (alive[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                alive = alive[alive < len(self.levels[depth - 1][0])]
        return self.order[alive]


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """How many members of each set fall into each of ``COORDINATES`` hash groups."""
    if not sets:
        return np.zeros((0, COORDINATES), np.int32)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    group = (np.concatenate(sets) & np.uint64(COORDINATES - 1)).astype(np.int64)
    return np.bincount(row * COORDINATES + group, minlength=len(sets) * COORDINATES).reshape(len(sets), -1).astype(np.int32)


def links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Linked pairs that connect all sets which links connect; ``right=None`` searches within ``left``.

    Pairs already connected are not verified again, so a group of mutual
    near copies costs about one verification per member.
    """
    own = right is None
    right = left if own else right
    shift = 0 if own else len(left)
    # The group of each set, and the members of groups; the smaller one is renamed when two join.
    group = np.arange(shift + len(right))
    joined: dict[int, list[int]] = {}

    def join(x: int, y: int) -> None:
        small, large = sorted((int(group[x]), int(group[y])), key=lambda g: len(joined.get(g, (g,))))
        moved = joined.pop(small, [small])
        joined.setdefault(large, [large]).extend(moved)
        group[moved] = large

    tree, points, out = CountTree(right), count_vectors(left), []
    for a, members in enumerate(left):
        last = a if own else len(right)
        found = tree.search(points[a], len(members), percent, lambda rows: (rows < last) & (group[rows + shift] != group[a]))
        while len(found):
            b, found = int(found[0]), found[1:]
            other = right[b]
            small, large = (members, other) if len(members) < len(other) else (other, members)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int(np.count_nonzero(large[at] == small))
            if 100 * both >= percent * (len(members) + len(other) - both):
                join(a, b + shift)
                out.append((a, b))
                found = found[group[found + shift] != group[a]]
    return out


def near_copies(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Components of texts linked by shingle overlap: ``(doc_id, n_shingles, component_id)``.

    Two texts link when their sets of distinct ``width``-word shingles share
    at least ``percent`` per cent of their union.  Texts without words link
    with nothing.  ``component_id`` is the smallest ``doc_id`` that links
    reach.  Each row of ``docs (doc_id, text)`` gives one row; repeated rows
    link with each other, null texts count as empty, and other columns are
    ignored.  A row without ``doc_id`` takes part and may have a null
    component only if no row of its component has an id.
    """
    named = _components(docs, width, percent)
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def keep_one(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``docs (doc_id, text)`` and its other columns, with one row of each component of near copies.

    The row with the smallest ``doc_id`` stays; rows without an id stay only
    if no other of their component has one.  Ids may be repeated: rows are
    told apart by id and text together, and of equal ones any single row
    stays.  Texts without words, null texts included, all stay.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    named = _components(docs, width, percent).where("n_shingles > 0").select("component", name.alias("name"))
    first = named.groupBy("component").agg(F.min("name").alias("name")).select("name", F.lit(True).alias("first"))
    # Joined by name, as one component may hold a large share of all rows.
    marked = named.groupBy("name").agg(F.count("*").alias("times")).join(first, "name", "left").withColumn("stays", F.coalesce("first", F.lit(False)))
    # The rows that the table below must not take over as they are.
    marked = keep(marked.where("not stays or times > 1").select(F.col("name.doc_id").alias("copy_id"), F.col("name.text_key").alias("copy_key"), "stays"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("text").cast("string")).alias("row key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("copy_id")) & (F.col("row key") == F.col("copy_key"))
    kept = rows.join(marked, same, "left_anti")
    repeated = marked.where("stays")
    if not repeated.isEmpty():
        once = rows.join(repeated, same, "left_semi").withColumn("row id", F.col("row.doc_id")).dropDuplicates(["row id", "row key"])
        kept = kept.unionByName(once.drop("row id"))
    return kept.select("row.*")


def _components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``(doc_id, text_key, n_shingles, component)`` of every row."""
    text = F.col("text").cast("string")
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    rows = keep(map_texts(docs, "text", ["doc_id", "text_key"], _SETS, lambda: _describe(width)))
    linked = connected_components(_search(_likely_sets(docs, rows, width, percent), percent))
    return rows.join(linked.select(F.col("node").alias("set_key"), "component"), "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"))


def _likely_sets(docs: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """``(set_key, n_shingles, members)`` of the sets that share enough shingles with others to link with one."""
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    unique = unique_shingles(docs, width, ceil(total / SLICE_SHINGLES) or 1)
    one = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("one")
    chosen = rows.where("n_shingles > 0").groupBy("set_key").agg(one, F.first("n_shingles").alias("n_shingles"))
    shared = F.col("n_shingles") - F.coalesce("n_unique", F.lit(0))
    likely = chosen.join(unique, "set_key", "left").where(100 * shared >= percent * F.col("n_shingles"))
    likely = keep(likely.select("set_key", "n_shingles", F.col("one.doc_id").alias("chosen_id"), F.col("one.text_key").alias("chosen_key")))
    texts = _chosen_texts(docs, F.broadcast(likely) if likely.count() <= BROADCAST_ROWS else likely)
    return keep(map_texts(texts, "text", ["set_key", "n_shingles"], _MEMBERS, lambda: _members(width)))


def _chosen_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``chosen`` with their texts, found by id and text hash together.

    Ids may be missing or repeated.  Of equal texts without an id one is
    taken, so that many copies do not meet in one search task.
    """
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("text_key") == F.col("chosen_key"))
    columns = ["set_key", "n_shingles", "text"]
    named = docs.where("doc_id is not null").join(chosen, same).select(columns)
    unnamed = docs.where("doc_id is null").join(chosen, same).select(columns)
    return named.unionByName(unnamed.dropDuplicates(["set_key"]))


def clusters(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_key, cluster)`` of all sets that share one of their rarest shingles with another."""
    members = sets.select("set_key", "n_shingles", F.explode("members").alias("member"))
    often = members.groupBy("member").agg(F.count("*").alias("times")).where("times > 1")
    own = Window.partitionBy("set_key")
    # Shingles of no other set come first in the order and need no row of their own.
    place = F.col("n_shingles") - F.count("*").over(own) + F.row_number().over(own.orderBy("times", "member"))
    rarest = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    shared = keep(members.join(often, "member").withColumn("place", place).where(F.col("place") <= rarest).select("member", "set_key"))
    hubs = shared.groupBy("member").agg(F.min("set_key").alias("hub"))
    edges = shared.join(hubs, "member").where("set_key <> hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges.distinct()).select(F.col("node").alias("set_key"), F.col("component").alias("cluster"))


def block_of(set_key: Column, blocks: Column) -> Column:
    """The block of its cluster that a set is searched in."""
    return F.pmod(F.xxhash64(set_key), blocks).cast("int")


def _search(sets: DataFrame, percent: int) -> DataFrame:
    """Verified links ``(a, b)`` between set keys."""
    placed = sets.join(keep(clusters(sets, percent)), "set_key")
    sizes = placed.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = placed.join(sizes, "cluster")

    block = block_of(F.col("set_key"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    spread = placed.select("cluster", "set_key", "members", block.alias("block"), F.explode(pairs).alias("pair"))
    spread = spread.select("cluster", F.col("pair.i").alias("i"), F.col("pair.j").alias("j"), "block", "set_key", "members")

    def search(group: pa.Table) -> pa.Table:
        keys, block = group["set_key"].to_numpy(), group["block"].to_numpy()
        column = group["members"].combine_chunks()
        sets = [x.values.to_numpy().view(np.uint64) for x in column]
        _, once = np.unique(keys, return_index=True)
        i, j = group["i"][0].as_py(), group["j"][0].as_py()
        left = [k for k in once.tolist() if block[k] == i]
        right = left if i == j else [k for k in once.tolist() if block[k] == j]
        found = links([sets[k] for k in left], None if i == j else [sets[k] for k in right], percent)
        return pa.table(
            {
                "a": pa.array([int(keys[left[a]]) for a, _ in found], pa.int64()),
                "b": pa.array([int(keys[right[b]]) for _, b in found], pa.int64()),
            }
        )

    return spread.groupBy("cluster", "i", "j").applyInArrow(search, "a long, b long")
