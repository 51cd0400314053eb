"""Landed bar deliveries: one current bar per series and open time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.functions import all_finite
from barforge.spec import BAR_KEY, PRICE_COLUMNS

CANDLE_COLUMNS = ("symbol", "interval_name", "ts", "iso", "open", "high", "low",
                  "close", "volume", "trades", "arrival_id")


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The landed delivery table (Parquet)."""
    return spark.read.parquet(path)


def latest_deliveries(candles: DataFrame, order: str = "arrival_id") -> DataFrame:
    """The latest delivery of each bar key, by ``order`` (unique per key).

    One ``max_by`` per column on a primitive order key: a hash aggregation
    with partial aggregation on the map side, so a repeatedly revised key
    never gathers all its deliveries in one place and nothing is sorted.
    """
    value_cols = [c for c in candles.columns if c not in BAR_KEY]
    latest = candles.groupBy(*BAR_KEY).agg(
        *[(F.max(order) if c == order else F.max_by(c, F.col(order))).alias(c) for c in value_cols]
    )
    return latest.select(*BAR_KEY, *value_cols)


def latest_bars(candles: DataFrame) -> DataFrame:
    """One clean bar per ``(symbol, interval_name, ts)``.

    The delivery with the largest ``arrival_id`` wins; the bar is then
    dropped if that delivery lacks a finite open, high, low, close or volume
    (there is no fallback to an earlier delivery).  ``trades`` passes through.
    """
    latest = latest_deliveries(candles.select(*CANDLE_COLUMNS))
    return latest.where(all_finite(PRICE_COLUMNS)).select(*CANDLE_COLUMNS)


def bars_from_candles(candles: DataFrame) -> DataFrame:
    """Clean bars without the delivery id, ready for the feature job."""
    return latest_bars(candles).drop("arrival_id")


# Cross-check SQL: the latest delivery per bar key, kept only with finite OHLCV.
LATEST_BARS_SQL = """
SELECT symbol, interval_name, ts, iso, open, high, low, close, volume, trades, arrival_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval_name, ts ORDER BY arrival_id DESC) AS rn
  FROM candles
)
WHERE rn = 1
  AND open IS NOT NULL AND NOT isnan(open) AND NOT isinf(open)
  AND high IS NOT NULL AND NOT isnan(high) AND NOT isinf(high)
  AND low IS NOT NULL AND NOT isnan(low) AND NOT isinf(low)
  AND close IS NOT NULL AND NOT isnan(close) AND NOT isinf(close)
  AND volume IS NOT NULL AND NOT isnan(volume) AND NOT isinf(volume)
"""
