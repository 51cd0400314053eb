"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.llm.store import keep

# Edges that one task can finish sooner than another pass over the cluster would start.
LAST_EDGES = 10_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the edges ``a[i] - b[i]``, and the smallest node that each one reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    head = np.arange(len(nodes))
    while (head[left] != head[right]).any():
        low, high = np.minimum(head[left], head[right]), np.maximum(head[left], head[right])
        np.minimum.at(head, high, low)
        while (head[head] != head).any():
            head = head[head]
    return nodes, nodes[head]


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if parts:
        found = smallest_reachable(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["node", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; nodes are 64-bit integers.

    Each pass draws a number for every node, points it to its neighbour (or
    itself) with the smallest one and contracts the graph to the nodes
    pointed to.  That leaves a fixed share of them on average, so the edges
    shrink to a last few in a logarithmic number of passes, and one task joins
    those.  The smallest neighbour is an aggregate that combines before the
    shuffle; a node with very many edges is no hot spot.  A component is
    named by one of its nodes.
    """
    steps = []
    edges = keep(edges.where("a <> b"))
    while edges.count() > LAST_EDGES:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        draw, own = (F.struct(F.xxhash64(c, F.lit(len(steps))).alias("draw"), F.col(c).alias("to")) for c in ("b", "node"))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min(draw).alias("other"))
        parent = keep(nearest.select("node", F.least(F.col("other"), own)["to"].alias("parent")))
        steps.append(parent)
        edges = keep(
            edges.join(parent.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(parent.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa <> pb")
            .select(F.col("pa").alias("a"), F.col("pb").alias("b"))
            .distinct()
        )
    steps.append(keep(edges.coalesce(1).mapInArrow(_finish, "node long, parent long")))
    out = steps[0].select("node", F.col("parent").alias("component"))
    for step in steps[1:]:
        moved = step.select(F.col("node").alias("component"), "parent")
        out = out.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
    return out
