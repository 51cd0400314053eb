"""Mixing sources to target weights by a proportionate-fair schedule.

Every source is cut into blocks of equal size.  A block may run from its
release time on and must run by its deadline, both spaced by the source's
target weight; serving the earliest deadline first keeps every source within
one block of its share at any point.  With weights rounded to a cycle the
schedule repeats, so one cycle is a small table that all blocks look up.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slots of a cycle, or four for each source if that is more.
CYCLE = 4096
BLOCK_BYTES = 1 << 18
# Bytes that are numbered together when a source is cut into blocks.
BUCKET_BYTES = 8 << 20


def slots(weights: dict, cycle: int) -> dict:
    """Whole slots of a cycle for each source, in proportion to its weight and at least one."""
    total = sum(weights.values())
    exact = {k: max(1.0, w / total * cycle) for k, w in weights.items()}
    out = {k: int(x) for k, x in exact.items()}
    order = sorted(exact, key=lambda k: (out[k] - exact[k], str(k)))
    short = cycle - sum(out.values())
    for k in order[: max(short, 0)]:
        out[k] += 1
    while (over := sum(out.values()) - cycle) > 0:
        largest = max(out, key=lambda k: (out[k], str(k)))
        out[largest] -= min(over, max(1, out[largest] // 2))
    return out


def schedule(shares: dict) -> list[tuple[object, int, int]]:
    """``(source, block, slot)`` of one cycle, by earliest deadline among released blocks."""
    cycle = sum(shares.values())
    released: dict[int, list] = {}
    for order, (source, share) in enumerate(shares.items()):
        for block in range(share):
            deadline = -(-(block + 1) * cycle // share)
            released.setdefault(block * cycle // share, []).append((deadline, order, block, source))
    waiting: list = []
    out = []
    for slot in range(cycle):
        for entry in released.get(slot, ()):
            heappush(waiting, entry)
        _, _, block, source = heappop(waiting)
        out.append((source, block, slot))
    return out


def tempered_weights(docs: DataFrame, power: float = 0.5) -> dict:
    """Target weights that grow as a power of each source's size, so small sources get more than their share."""
    sizes = docs.groupBy("source").agg(F.sum(F.octet_length(F.col("text").cast("string"))).alias("size"))
    return {row["source"]: max(row["size"] or 0, 1) ** power for row in sizes.collect()}


def mix(docs: DataFrame, weights: dict, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of ``docs (source, text)``, in the order of the mixture.

    Adds ``slot``, the block's time in the schedule, and ``place``, the
    row's position in bytes within its source; both replace columns of the
    same name.  Rows of a source follow each other in an order drawn from
    their values.  As long as every source lasts, any prefix of the slots
    holds each source's share to within one block; later slots of a spent
    source stay empty.  Nothing is dropped or repeated.  A null ``source``
    is a source of its own, a null text has no size, and a source without a
    weight counts as the smallest one.  Other columns are kept as they are,
    whatever their names.  The schedule has a few rows for each source and is
    made by the driver, so sources should number thousands, not millions.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("slot", "place")]
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size")).collect()
    weights = {row["source"]: weights.get(row["source"], min(weights.values(), default=1)) for row in sizes}
    if not weights:
        return docs.select(*columns, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("place"))
    shares = slots(weights, max(CYCLE, 4 * len(weights)))

    kind = docs.schema["source"].dataType.simpleString()
    number = {row["source"]: k for k, row in enumerate(sizes)}
    sources = spark.createDataFrame(
        [(r["source"], number[r["source"]], r["size"] // BUCKET_BYTES + 1, shares[r["source"]]) for r in sizes],
        f"name {kind}, number int, buckets long, share long",
    )
    cycle = spark.createDataFrame([(number[source], turn, time) for source, turn, time in schedule(shares)], "number int, turn long, time long")

    def timed(df: DataFrame) -> DataFrame:
        """``df (number, place)`` with the ``slot`` of its block."""
        df = df.withColumn("block", F.floor(F.col("place") / block_bytes)).withColumn("turn", F.col("block") % F.col("share"))
        slot = F.floor(F.col("block") / F.col("share")) * sum(shares.values()) + F.col("time")
        return df.join(F.broadcast(cycle), ["number", "turn"]).withColumn("slot", slot)

    # The input's columns travel in one struct, so none can clash with those below.
    draw = F.xxhash64(*(F.col(f"`{c}`") for c in columns if c != "text"), F.col("text"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), "source", size.alias("size"), draw.alias("draw"))
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("bucket", F.pmod("draw", "buckets"))

    # Where each block begins is worked out on sizes alone, so that the texts are moved only once.
    bucket = ["number", "share", "bucket"]
    short = rows.groupBy(*bucket, "draw").agg(F.sum("size").alias("size"))
    before = Window.partitionBy("number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = short.groupBy("number", "bucket").agg(F.sum("size").alias("filled"))
    offsets = offsets.select("number", "bucket", F.coalesce(F.sum("filled").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    short = short.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(offsets, ["number", "bucket"])
    blocks = timed(short.withColumn("place", F.col("offset") + F.col("inside"))).groupBy(*bucket, "slot").agg(F.min("draw").alias("first"), F.min("place").alias("begin"))
    blocks = blocks.groupBy("number", "bucket").agg(F.collect_list(F.struct("first", "begin", "slot")).alias("blocks"))

    own = F.array_max(F.filter("blocks", lambda b: b["first"] <= F.col("draw")))
    rows = rows.join(F.broadcast(blocks), ["number", "bucket"]).withColumn("own", own)
    rows = rows.select("row", "size", "draw", *bucket, F.col("own.begin").alias("begin"), F.col("own.slot").alias("near")).repartitionByRange("near")
    inside = Window.partitionBy("near", "bucket").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.col("begin") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    # Equal rows are dealt together, but those that reach into the next block have its slot.
    return timed(rows).select("row.*", "slot", "place").sortWithinPartitions("slot", "place")
