"""Bars from a stream of trade prints that every late print still corrects.

Two tables are kept under one folder (see ``sources.snapshots``):

* ``bars``: one mergeable partial bar for each symbol and open time.  New
  trades are rolled up on their own and merged in, so the trades already
  counted are not read again.
* ``ledger``: the trades already counted, by day, only ever added to.  A
  print whose trade is in the ledger changes nothing, unless it is the copy
  that should have counted (see ``BEST_COPY``).  Then the old copy is struck
  out, and the bars that held either copy are rolled up anew from the ledger.

Each batch changes ``bars`` first and then ``ledger``, and both note its number.
A batch that is replayed after a stop skips the tables that already hold it, so no
trade is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.operators.sequence import materialize
from barforge.sources import snapshots
from barforge.sources.ticks import valid_prints
from barforge.spec import INTERVAL_SECONDS

# The copy of a trade that counts is the first one by these columns.
BEST_COPY = ("ingest_time", "trade_time", "price", "qty")

TRADE = ["symbol", "trade_id"]
BAR = ["symbol", "ts"]
BAR_PARTS = ["symbol", "month"]


def _day(time: Column) -> Column:
    return F.date_format(time, "yyyy-MM-dd")


def _with_month(bars: DataFrame) -> DataFrame:
    return bars.withColumn("month", F.date_format(F.timestamp_seconds("ts"), "yyyy-MM"))


def _bar_of(copy: str, step: int) -> Column:
    return (F.floor(F.unix_micros(F.col(f"{copy}.trade_time")) / (step * 1_000_000)) * step).cast("long")


def _partial_bars(trades: DataFrame, step: int) -> DataFrame:
    """Roll trades up into bars that can be merged: first and last trade instead of open and close."""
    print_ = F.struct("copy.trade_time", "trade_id", "copy.price")
    return trades.groupBy("symbol", _bar_of("copy", step).alias("ts")).agg(
        F.min(print_).alias("first"),
        F.max(print_).alias("last"),
        F.max("copy.price").alias("high"),
        F.min("copy.price").alias("low"),
        F.sum("copy.qty").alias("volume"),
        F.count("*").alias("trades"),
    )


def _merge(bars: DataFrame) -> DataFrame:
    how = {"first": F.min, "last": F.max, "high": F.max, "low": F.min, "volume": F.sum, "trades": F.sum}
    return bars.groupBy(*BAR).agg(*(f(name).alias(name) for name, f in how.items()))


def _counted(ledger: DataFrame) -> DataFrame:
    """Trades of the ledger whose copy was not struck out."""
    return ledger.groupBy(*TRADE, "copy").agg(F.min("counts").alias("counts")).where("counts").drop("counts")


def _last_batch(spark: SparkSession, table: str) -> int:
    found = snapshots.version(spark, table)
    return found.notes["batch"] if found else -1


def count_batch(prints: DataFrame, batch: int, root: str, interval_name: str = "15m") -> None:
    """Count one batch of prints; a batch number that is already counted changes nothing."""
    spark, step = prints.sparkSession, INTERVAL_SECONDS[interval_name]
    bars, ledger = f"{root}/bars", f"{root}/ledger"
    if _last_batch(spark, ledger) >= batch:
        return
    copies = materialize(valid_prints(prints).groupBy(*TRADE).agg(F.min(F.struct(*BEST_COPY)).alias("copy")))
    ids = copies.agg(F.min("trade_id").alias("low"), F.max("trade_id").alias("high"), F.count("*").alias("n")).first()
    if not ids["n"]:
        return

    old = spark.createDataFrame([], copies.withColumn("counts", F.lit(True)).withColumn("day", F.lit("")).schema)
    if snapshots.version(spark, ledger):
        old = snapshots.read(spark, ledger)
    # Ids mostly rise with time, so their range spares most of the ledger's row groups.
    same = _counted(old.where(F.col("trade_id").between(ids["low"], ids["high"]))).withColumnRenamed("copy", "old")
    matched = materialize(copies.join(same, TRADE, "left"))
    fresh = matched.where("old is null").drop("old")
    better = matched.where("copy < old")
    entries = (
        fresh.unionByName(better.drop("old"))
        .withColumn("counts", F.lit(True))
        .unionByName(better.select(*TRADE, F.col("old").alias("copy"), F.lit(False).alias("counts")))
        .withColumn("day", _day(F.col("copy.trade_time")))
    )

    if _last_batch(spark, bars) < batch:
        changed = _partial_bars(fresh, step)
        moved = better.select("symbol", F.explode(F.array(_bar_of("copy", step), _bar_of("old", step))).alias("ts")).distinct()
        redone = moved.limit(0).select(*BAR)
        if better.limit(1).count():
            redone = materialize(moved)
            days = redone.select(_day(F.timestamp_seconds("ts")).alias("day")).distinct()
            trades = _counted(old.unionByName(entries).join(days, "day", "left_semi"))
            again = _partial_bars(trades, step).join(redone, BAR, "left_semi")
            changed = changed.join(redone, BAR, "left_anti").unionByName(again)
        changed = materialize(_with_month(changed))
        touched = changed.select(*BAR_PARTS).unionByName(_with_month(redone).select(*BAR_PARTS)).distinct()
        merged = changed.drop("month")
        if snapshots.version(spark, bars):
            stored = snapshots.read(spark, bars).join(touched, BAR_PARTS, "left_semi").drop("month")
            merged = stored.join(redone, BAR, "left_anti").unionByName(merged)
        snapshots.commit(_with_month(_merge(merged)).repartition(*BAR_PARTS), bars, BAR_PARTS, cleared=touched, notes={"batch": batch})
    snapshots.commit(entries.sortWithinPartitions("day", "trade_id"), ledger, ["day"], append=True, notes={"batch": batch})


def read_bars(spark: SparkSession, root: str, interval_name: str = "15m") -> DataFrame:
    """The bars counted so far, in the columns of the batch roll-up."""
    return snapshots.read(spark, f"{root}/bars").select(
        "symbol",
        F.lit(interval_name).alias("interval_name"),
        "ts",
        F.timestamp_seconds("ts").alias("iso"),
        F.col("first.price").alias("open"),
        "high",
        "low",
        F.col("last.price").alias("close"),
        "volume",
        "trades",
    )


def start_exact_bars(prints: DataFrame, root: str, checkpoint_path: str, interval_name: str = "15m", available_now: bool = True) -> StreamingQuery:
    """Count a stream of prints; with ``available_now`` the query stops when it has read all there is."""
    writer = prints.writeStream.option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(lambda batch, number: count_batch(batch, number, root, interval_name))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
