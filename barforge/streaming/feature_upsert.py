"""Keep the feature table current while bar deliveries stream in.

Each micro-batch (``foreachBatch``):

1. merges the batch's deliveries into the delivery table (latest
   ``arrival_id`` per bar key wins), rewriting only the touched series;
2. finds, per touched series, the earliest bar whose delivery changed;
3. recomputes features from that bar on, carrying state from the stored
   feature rows: the last 98 bars before it (the longest lookback) and the
   EMA12, EMA26 and MACD-signal values of the bar just before it, which
   seed the EMA recursions;
4. replaces the touched series' rows from that bar on in the feature table.

Both tables are partitioned by series and month; a batch rewrites only the
months it touches (deliveries) or that follow its earliest change
(features).  Rows before the earliest change are kept as stored, so a
revised or late bar updates its own row and every later row that depends on
it.  A bar revised to an unusable price loses its row; replacing partitions
cannot empty one, so each rewritten month gets a marker row without ``ts``,
which readers skip.  Both are snapshot tables, so each write takes effect at once, and a
batch replayed after a restart produces the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.functions import all_finite
from barforge.operators.ema import with_ema
from barforge.operators.features import _windowed_features
from barforge.operators.sequence import BLOCK, HOME, INDEX, blocked, materialize, with_row_index
from barforge.sources import snapshots
from barforge.sources.candles import CANDLE_COLUMNS, latest_deliveries
from barforge.spec import BAR_KEY, FEATURE_COLUMNS, LONGEST_LOOKBACK, PRICE_COLUMNS, SERIES_KEY

KEY = list(SERIES_KEY)
MONTH = "month"
PARTS = KEY + [MONTH]
FEATURE_TABLE_COLUMNS = list(BAR_KEY) + list(FEATURE_COLUMNS) + [INDEX]


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format(F.timestamp_seconds(F.col("ts")), "yyyy-MM"))


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows without markers."""
    return snapshots.read(spark, path).where("ts is not null")


def _read_parts(spark: SparkSession, path: str, keys: DataFrame, on: list[str], columns: list[str]) -> DataFrame | None:
    """Stored rows of the partitions matching ``keys`` on ``on`` (series, or series and month)."""
    if snapshots.version(spark, path) is None:
        return None
    return _read_table(spark, path).join(keys, on=on, how="left_semi").select(*columns)


def update_features(spark: SparkSession, batch: DataFrame, root: str, block_rows: int = 2048) -> None:
    """Apply one batch of deliveries to the delivery and feature tables under ``root``."""
    deliveries_path = os.path.join(root, "deliveries")
    features_path = os.path.join(root, "features")
    incoming = latest_deliveries(batch.select(*CANDLE_COLUMNS))
    incoming = materialize(_month(incoming))
    series = incoming.select(*KEY).distinct()
    if series.limit(1).count() == 0:
        return
    months = incoming.select(*PARTS).distinct()
    old = _read_parts(spark, deliveries_path, months, PARTS, list(CANDLE_COLUMNS))
    fresh_deliveries = incoming.drop(MONTH)
    both = fresh_deliveries if old is None else old.unionByName(fresh_deliveries)
    merged = materialize(latest_deliveries(both))
    changed = merged.join(incoming.select(*BAR_KEY, "arrival_id"), on=list(BAR_KEY) + ["arrival_id"], how="left_semi")
    starts = materialize(changed.groupBy(*KEY).agg(F.min("ts").alias("_start")))
    snapshots.commit(_month(merged.select(*CANDLE_COLUMNS)).repartition(*PARTS), deliveries_path, PARTS)

    current = _read_parts(spark, deliveries_path, series, KEY, list(CANDLE_COLUMNS))
    bars = current.join(starts, on=KEY, how="inner").where(F.col("ts") >= F.col("_start")).drop("_start")
    bars = bars.where(all_finite(PRICE_COLUMNS)).drop("arrival_id")
    stored = _read_parts(spark, features_path, series, KEY, FEATURE_TABLE_COLUMNS)
    if stored is not None:
        stored = stored.join(starts, on=KEY, how="inner")
        before = stored.where(F.col("ts") < F.col("_start"))
        last = before.groupBy(*KEY).agg(F.max_by(F.struct(INDEX, "EMA12", "EMA26", "MACD_signal"), INDEX).alias("_s"))
        state = last.select(*KEY, F.col("_s._i").alias("_p"), F.col("_s.EMA12").alias("_e12"),
                            F.col("_s.EMA26").alias("_e26"), F.col("_s.MACD_signal").alias("_sig"))
        carried = before.join(state, on=KEY, how="inner").where(F.col(INDEX) >= F.col("_p") - (LONGEST_LOOKBACK - 1))
        carried = carried.select(*BAR_KEY, "iso", *PRICE_COLUMNS, "trades", INDEX)
        start_month = F.date_format(F.timestamp_seconds(F.col("_start")), "yyyy-MM")
        kept = _month(before).where(F.col(MONTH) >= start_month).select(*FEATURE_TABLE_COLUMNS)
        markers = _month(stored.where(F.col("ts") >= F.col("_start"))).select(*PARTS).distinct()
    else:
        state = None
        carried = None
        kept = None
    fresh = bars
    offsets = starts.select(*KEY)
    if state is not None:
        offsets = offsets.join(state.select(*KEY, "_p"), on=KEY, how="left")
    else:
        offsets = offsets.withColumn("_p", F.lit(None).cast("bigint"))
    fresh = with_row_index(fresh, index="_r", bucket_rows=block_rows).join(offsets, on=KEY, how="inner")
    fresh = fresh.withColumn(INDEX, F.coalesce(F.col("_p"), F.lit(-1)) + 1 + F.col("_r")).drop("_r", "_p")
    rows = fresh if carried is None else carried.unionByName(fresh)
    rows = materialize(rows)
    win = blocked(rows, before=LONGEST_LOOKBACK, block_rows=block_rows)
    feats = _windowed_features(win).where(F.col(HOME)).drop(HOME, BLOCK)
    feats = feats.join(fresh.select(*BAR_KEY), on=list(BAR_KEY), how="left_semi")
    feats = materialize(feats)
    feats = _continue_emas(spark, feats, state, block_rows)
    out = feats.select(*FEATURE_TABLE_COLUMNS)
    if kept is not None:
        out = _month(kept.unionByName(out)).unionByName(markers, allowMissingColumns=True)
    else:
        out = _month(out)
    snapshots.commit(out.repartition(*PARTS), features_path, PARTS)


def _continue_emas(spark: SparkSession, feats: DataFrame, state: DataFrame | None, block_rows: int) -> DataFrame:
    """EMA12, EMA26, MACD and signal for new rows, seeded from the stored state.

    A seed row holding the stored values is placed at relative position 0;
    since an EMA starts at its first input, the recursion then continues
    exactly from the stored values.
    """
    rel = "_rel"
    if state is not None:
        base = feats.join(state, on=KEY, how="left")
    else:
        base = feats.withColumn("_p", F.lit(None).cast("bigint")).withColumn("_e12", F.lit(None).cast("double")) \
            .withColumn("_e26", F.lit(None).cast("double")).withColumn("_sig", F.lit(None).cast("double"))
    has_seed = F.col("_p").isNotNull()
    new_rows = base.select("*", (F.col(INDEX) - F.coalesce(F.col("_p"), F.lit(-1)) - F.when(has_seed, 0).otherwise(1)
                                 ).alias(rel), F.col("close").alias("_x12"), F.col("close").alias("_x26"))
    seeds = base.where(has_seed).groupBy(*KEY).agg(
        F.first("_p").alias("_p"), F.first("_e12").alias("_x12"), F.first("_e26").alias("_x26"),
        F.first("_sig").alias("_sig"))
    seed_rows = seeds.select(*KEY, F.lit(0).cast("bigint").alias(rel), "_x12", "_x26", "_sig")
    series_rows = new_rows.select(*KEY, rel, "_x12", "_x26", F.lit(None).cast("double").alias("_sig"))
    both = series_rows.unionByName(seed_rows)
    e = with_ema(both, [("_x12", 12, "EMA12"), ("_x26", 26, "EMA26")], index=rel, block_rows=block_rows)
    e = materialize(e.withColumn("MACD", F.col("EMA12") - F.col("EMA26")))
    seeded = e.withColumn("_x9", F.when(F.col("_sig").isNotNull(), F.col("_sig")).otherwise(F.col("MACD")))
    s = with_ema(seeded, [("_x9", 9, "MACD_signal")], index=rel, block_rows=block_rows)
    s = s.where(F.col("_sig").isNull()).select(*KEY, rel, "EMA12", "EMA26", "MACD", "MACD_signal")
    return new_rows.drop("EMA12", "EMA26", "MACD", "MACD_signal").join(s, on=KEY + [rel], how="inner")


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table kept by the stream (46 contract columns per bar)."""
    return _read_table(spark, os.path.join(root, "features")).select(*BAR_KEY, *FEATURE_COLUMNS)


def start_feature_upsert(deliveries: DataFrame, root: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream: each micro-batch of deliveries updates the tables under ``root``."""
    spark = deliveries.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        update_features(spark, batch, root)

    writer = deliveries.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

