"""Runnable bar and feature queries over a folder of tables.

Each function takes a session and the folder holding the input tables and
returns the result DataFrame, lazily; ``*_SQL`` constants restate the same
result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.operators import features as feat
from barforge.plans.tables import table
from barforge.sources.candles import LATEST_BARS_SQL, bars_from_candles
from barforge.sources.candles import latest_bars as _latest_bars

CLEAN_BARS_SQL = f"""
SELECT symbol, interval_name, ts, iso, open, high, low, close, volume, trades
FROM ({LATEST_BARS_SQL})
"""
BAR_FEATURES_SQL = feat.feature_sql(CLEAN_BARS_SQL)

CANDLE_SHAPE_COLUMNS = ["candle_return", "candle_range_pct", "candle_body_pct", "up_candle", "close_return_1"]
WINDOW_CANDLE_COLUMNS = ["window_open", "window_high", "window_low", "window_close", "window_return",
                         "window_range", "window_body_size", "close_position"]
VOLUME_WINDOW_COLUMNS = ["window_volume_sum", "window_volume_mean", "window_volume_std", "volume_change",
                         "volume_ratio_16"]
RETURN_STATS_COLUMNS = ["mean_15m_return", "std_15m_return", "max_15m_return", "min_15m_return",
                        "up_candle_ratio"]
VOLATILITY_COLUMNS = ["volatility_16", "volatility_32"]
MOVING_AVERAGE_COLUMNS = ["MA7", "MA25", "MA99", "distance_ma7", "distance_ma25", "distance_ma99"]
EMA_COLUMNS = ["EMA12", "EMA26", "MACD", "MACD_signal"]
RSI_COLUMNS = ["RSI"]
BOLLINGER_COLUMNS = ["BB_upper", "BB_lower", "BB_width"]


def _group_sql(columns: list[str]) -> str:
    return f"SELECT symbol, interval_name, ts, {', '.join(columns)} FROM ({BAR_FEATURES_SQL})"


LATEST_BARS_QUERY_SQL = LATEST_BARS_SQL
CANDLE_SHAPE_SQL = _group_sql(CANDLE_SHAPE_COLUMNS)
WINDOW_CANDLE_SQL = _group_sql(WINDOW_CANDLE_COLUMNS)
VOLUME_WINDOW_SQL = _group_sql(VOLUME_WINDOW_COLUMNS)
RETURN_STATS_SQL = _group_sql(RETURN_STATS_COLUMNS)
VOLATILITY_SQL = _group_sql(VOLATILITY_COLUMNS)
MOVING_AVERAGES_SQL = _group_sql(MOVING_AVERAGE_COLUMNS)
EMA_MACD_SQL = _group_sql(EMA_COLUMNS)
RSI_SQL = _group_sql(RSI_COLUMNS)
BOLLINGER_SQL = _group_sql(BOLLINGER_COLUMNS)


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars of the landed candles, without the delivery id."""
    return bars_from_candles(table(spark, folder, "candles"))


def latest_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per series and open time: the latest delivery, finite OHLCV only."""
    return _latest_bars(table(spark, folder, "candles"))


def bar_features(spark: SparkSession, folder: str) -> DataFrame:
    """The full 46-column feature table for every bar of every series."""
    return feat.feature_rows(clean_bars(spark, folder), cut_lineage=False)


def candle_shape_features(spark: SparkSession, folder: str) -> DataFrame:
    """Candle return, range, body, up flag and one-bar close return."""
    return feat.feature_group(clean_bars(spark, folder), CANDLE_SHAPE_COLUMNS)


def window_candle_features(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low, close, return, range, body and close position of the 16-bar window."""
    return feat.feature_group(clean_bars(spark, folder), WINDOW_CANDLE_COLUMNS)


def volume_window_features(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 16-bar volume sum, mean, deviation, one-bar change and ratio to the mean."""
    return feat.feature_group(clean_bars(spark, folder), VOLUME_WINDOW_COLUMNS)


def return_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, deviation, max and min of one-bar returns over 16 bars, and the up-candle share."""
    return feat.feature_group(clean_bars(spark, folder), RETURN_STATS_COLUMNS)


def return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Sample deviation of one-bar returns over 16 and 32 bars."""
    return feat.feature_group(clean_bars(spark, folder), VOLATILITY_COLUMNS)


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """MA7, MA25, MA99 of close and the close's relative distance to each."""
    return feat.feature_group(clean_bars(spark, folder), MOVING_AVERAGE_COLUMNS)


def ema_macd(spark: SparkSession, folder: str) -> DataFrame:
    """EMA12, EMA26, MACD and its signal over each series' whole history."""
    return feat.ema_macd(clean_bars(spark, folder))


def ema_truncated_history(spark: SparkSession, folder: str) -> DataFrame:
    """EMA12, EMA26, MACD and signal restarted 511 rows back, as an incremental run sees them."""
    return feat.ema_truncated_history(clean_bars(spark, folder), history_rows=512)


def rsi_simple_mean(spark: SparkSession, folder: str) -> DataFrame:
    """RSI over 14 bars from simple means of gains and losses."""
    return feat.feature_group(clean_bars(spark, folder), RSI_COLUMNS)


def bollinger_bands(spark: SparkSession, folder: str) -> DataFrame:
    """20-bar Bollinger bands and band width."""
    return feat.feature_group(clean_bars(spark, folder), BOLLINGER_COLUMNS)
