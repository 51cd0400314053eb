"""The 39 derived bar features and the 46-column feature table.

All features are functions of the current and earlier bars of one series,
counted in rows (time gaps are ignored).  Rolling statistics are NULL until
their window is full (``roll``); every division by zero gives NULL.

Each series is numbered densely and cut into blocks of rows; each block also
receives copies of the 98 rows before it (the longest lookback, for MA99),
so all windows run on ``(series, block)`` partitions of bounded size and a
long series spreads over many tasks.  EMAs use the blocked prefix scan of
``barforge.operators.ema`` on the same blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.functions import roll, safe_div
from barforge.operators.ema import with_macd, with_restarted_macd
from barforge.operators.sequence import (
    DEFAULT_BLOCK_ROWS,
    HOME,
    INDEX,
    BLOCK,
    block_window,
    blocked,
    materialize,
    with_row_index,
)
from barforge.spec import BAR_KEY, FEATURE_COLUMNS, LONGEST_LOOKBACK, SERIES_KEY

W = WINDOW = 16


def _gain_loss(d: Column) -> tuple[Column, Column]:
    gain = F.when(d.isNotNull(), F.when(d > 0, d).otherwise(F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.when(d < 0, -d).otherwise(F.lit(0.0)))
    return gain, loss


def rsi_from_means(g: Column, l: Column) -> Column:
    """RSI from mean gain and mean loss: 100 - 100 / (1 + g / l).

    100 when there were gains but no losses, 50 when neither.
    """
    return (
        F.when(g.isNull() | l.isNull(), F.lit(None).cast("double"))
        .when(l > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / l))
        .when(g > 0, F.lit(100.0))
        .otherwise(F.lit(50.0))
    )


def _windowed_features(rows: DataFrame) -> DataFrame:
    """All non-EMA features, on blocked rows (copies included)."""
    w = block_window()
    close, open_, high, low, volume = (F.col(c) for c in ("close", "open", "high", "low", "volume"))
    pos = F.col(INDEX)
    prev_close = F.lag(close, 1).over(w)
    layer1 = rows.select(
        "*",
        safe_div(close - open_, open_).alias("candle_return"),
        safe_div(high - low, open_).alias("candle_range_pct"),
        safe_div(F.abs(close - open_), open_).alias("candle_body_pct"),
        F.when(close > open_, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("up_candle"),
        (safe_div(close, prev_close) - 1).alias("close_return_1"),
        (close - prev_close).alias("_d"),
        F.when(pos >= W - 1, F.lag(open_, W - 1).over(w)).alias("window_open"),
        roll(F.max, high, W, w, pos).alias("window_high"),
        roll(F.min, low, W, w, pos).alias("window_low"),
        close.alias("window_close"),
        roll(F.sum, volume, W, w, pos).alias("window_volume_sum"),
        roll(F.avg, volume, W, w, pos).alias("window_volume_mean"),
        roll(F.stddev_samp, volume, W, w, pos).alias("window_volume_std"),
        (safe_div(volume, F.lag(volume, 1).over(w)) - 1).alias("volume_change"),
        roll(F.avg, close, 7, w, pos).alias("MA7"),
        roll(F.avg, close, 25, w, pos).alias("MA25"),
        roll(F.avg, close, 99, w, pos).alias("MA99"),
        roll(F.avg, close, 20, w, pos).alias("_bb_m"),
        roll(F.stddev_samp, close, 20, w, pos).alias("_bb_s"),
    )
    r = F.col("close_return_1")
    gain, loss = _gain_loss(F.col("_d"))
    layer2 = layer1.select(
        "*",
        roll(F.avg, r, W, w).alias("mean_15m_return"),
        roll(F.stddev_samp, r, W, w).alias("std_15m_return"),
        roll(F.max, r, W, w).alias("max_15m_return"),
        roll(F.min, r, W, w).alias("min_15m_return"),
        roll(F.avg, F.col("up_candle"), W, w, pos).alias("up_candle_ratio"),
        roll(F.stddev_samp, r, 32, w).alias("volatility_32"),
        roll(F.avg, gain, 14, w).alias("_g"),
        roll(F.avg, loss, 14, w).alias("_l"),
    )
    wo, wh, wl = F.col("window_open"), F.col("window_high"), F.col("window_low")
    m, s = F.col("_bb_m"), F.col("_bb_s")
    return layer2.select(
        "*",
        safe_div(close - wo, wo).alias("window_return"),
        safe_div(wh - wl, wo).alias("window_range"),
        safe_div(F.abs(close - wo), wo).alias("window_body_size"),
        safe_div(volume, F.col("window_volume_mean")).alias("volume_ratio_16"),
        safe_div(close - wl, wh - wl).alias("close_position"),
        F.col("std_15m_return").alias("volatility_16"),
        rsi_from_means(F.col("_g"), F.col("_l")).alias("RSI"),
        (m + 2 * s).alias("BB_upper"),
        (m - 2 * s).alias("BB_lower"),
        safe_div((m + 2 * s) - (m - 2 * s), m).alias("BB_width"),
        safe_div(close - F.col("MA7"), F.col("MA7")).alias("distance_ma7"),
        safe_div(close - F.col("MA25"), F.col("MA25")).alias("distance_ma25"),
        safe_div(close - F.col("MA99"), F.col("MA99")).alias("distance_ma99"),
    )


def indexed_bars(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Bars with their dense per-series position ``_i``."""
    return with_row_index(bars, bucket_rows=block_rows)


def with_ema_features(rows: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """EMA12, EMA26, MACD and MACD_signal over each series' whole history (one blocked pass)."""
    return with_macd(rows, "close", block_rows=block_rows)


def feature_rows(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, with_index: bool = False,
                 cut_lineage: bool = True) -> DataFrame:
    """All 46 contract columns per bar, plus the series key and ``ts``.

    ``bars`` holds one row per ``(symbol, interval_name, ts)`` with finite
    OHLCV.  With ``with_index`` the dense position ``_i`` is kept.  With
    ``cut_lineage`` (for results that later stages read more than once) the
    table is written once; a result that is read once can skip that.

    The EMAs come first, while a bar is a short row: the windows then make the
    wide rows where their blocks are, and no wide row is moved.
    """
    averaged = with_ema_features(indexed_bars(bars, block_rows), block_rows)
    rows = blocked(averaged, before=LONGEST_LOOKBACK, block_rows=block_rows)
    feats = _windowed_features(rows).where(F.col(HOME)).drop(HOME, BLOCK)
    cols = list(BAR_KEY) + list(FEATURE_COLUMNS)
    if with_index:
        cols.append(INDEX)
    out = feats.select(*cols)
    return materialize(out) if cut_lineage else out


def windowed_feature_rows(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every feature except the EMA family, for queries that need no EMA."""
    rows = blocked(indexed_bars(bars, block_rows), before=LONGEST_LOOKBACK, block_rows=block_rows)
    return _windowed_features(rows).where(F.col(HOME)).drop(HOME, BLOCK)


def feature_group(bars: DataFrame, names: list[str], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Key, ``ts`` and the named non-EMA features of every bar."""
    return windowed_feature_rows(bars, block_rows).select(*SERIES_KEY, "ts", *names)


def ema_macd(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """EMA12, EMA26, MACD and MACD_signal of every bar, over whole histories."""
    rows = indexed_bars(bars.select(*BAR_KEY, "close"), block_rows)
    return with_ema_features(rows, block_rows).select(*BAR_KEY, "EMA12", "EMA26", "MACD", "MACD_signal")


def ema_truncated_history(bars: DataFrame, history_rows: int = 512,
                          block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """EMA12, EMA26, MACD and MACD_signal of every bar from its last ``history_rows`` rows alone.

    The recursions start at the first of those rows, with its close and a
    signal of 0.  This is what an incremental run gets that reads no more.
    """
    rows = indexed_bars(bars.select(*BAR_KEY, "close"), block_rows)
    return with_restarted_macd(rows, history_rows, block_rows).select(*BAR_KEY, "EMA12", "EMA26", "MACD", "MACD_signal")


def feature_sql(bars_sql: str) -> str:
    """Cross-check SQL of the 46-column feature table over the bars of ``bars_sql``."""
    from barforge.functions import sql as S

    def r16(fn: str, x: str) -> str:
        return S.roll(fn, x, 16)

    return f"""
WITH bars AS ({bars_sql}),
l1 AS (
  SELECT symbol, interval_name, ts, iso, open, high, low, close, volume, trades,
    {S.div('close - open', 'open')} AS candle_return,
    {S.div('high - low', 'open')} AS candle_range_pct,
    {S.div('abs(close - open)', 'open')} AS candle_body_pct,
    CAST(CASE WHEN close > open THEN 1 ELSE 0 END AS INTEGER) AS up_candle,
    {S.div('close', 'lag(close) OVER (PARTITION BY symbol, interval_name ORDER BY ts)')} - 1 AS close_return_1,
    close - lag(close) OVER (PARTITION BY symbol, interval_name ORDER BY ts) AS d,
    lag(open, 15) OVER (PARTITION BY symbol, interval_name ORDER BY ts) AS window_open,
    {r16('max', 'high')} AS window_high,
    {r16('min', 'low')} AS window_low,
    close AS window_close,
    {r16('sum', 'volume')} AS window_volume_sum,
    {r16('avg', 'volume')} AS window_volume_mean,
    {r16('stddev_samp', 'volume')} AS window_volume_std,
    {S.div('volume', 'lag(volume) OVER (PARTITION BY symbol, interval_name ORDER BY ts)')} - 1 AS volume_change,
    {S.roll('avg', 'close', 7)} AS MA7,
    {S.roll('avg', 'close', 25)} AS MA25,
    {S.roll('avg', 'close', 99)} AS MA99,
    {S.roll('avg', 'close', 20)} AS bb_m,
    {S.roll('stddev_samp', 'close', 20)} AS bb_s,
    {S.ema('close', 12)} AS EMA12,
    {S.ema('close', 26)} AS EMA26
  FROM bars
),
l2 AS (
  SELECT *,
    {r16('avg', 'close_return_1')} AS mean_15m_return,
    {r16('stddev_samp', 'close_return_1')} AS std_15m_return,
    {r16('max', 'close_return_1')} AS max_15m_return,
    {r16('min', 'close_return_1')} AS min_15m_return,
    {r16('avg', 'up_candle')} AS up_candle_ratio,
    {S.roll('stddev_samp', 'close_return_1', 32)} AS volatility_32,
    {S.roll('avg', 'CASE WHEN d IS NULL THEN NULL WHEN d > 0 THEN d ELSE 0.0 END', 14)} AS g,
    {S.roll('avg', 'CASE WHEN d IS NULL THEN NULL WHEN d < 0 THEN -d ELSE 0.0 END', 14)} AS l,
    EMA12 - EMA26 AS MACD
  FROM l1
)
SELECT symbol, interval_name, ts, iso, open, high, low, close, volume, trades,
  candle_return, candle_range_pct, candle_body_pct, up_candle, close_return_1,
  window_open, window_high, window_low, window_close,
  {S.div('close - window_open', 'window_open')} AS window_return,
  {S.div('window_high - window_low', 'window_open')} AS window_range,
  {S.div('abs(close - window_open)', 'window_open')} AS window_body_size,
  window_volume_sum, window_volume_mean, window_volume_std, volume_change,
  {S.div('volume', 'window_volume_mean')} AS volume_ratio_16,
  mean_15m_return, std_15m_return, max_15m_return, min_15m_return, up_candle_ratio,
  {S.div('close - window_low', 'window_high - window_low')} AS close_position,
  std_15m_return AS volatility_16, volatility_32,
  MA7, MA25, MA99, EMA12, EMA26, MACD,
  {S.ema('MACD', 9)} AS MACD_signal,
  CASE WHEN g IS NULL OR l IS NULL THEN NULL
       WHEN l > 0 THEN 100 - 100 / (1 + g / l)
       WHEN g > 0 THEN 100.0 ELSE 50.0 END AS RSI,
  bb_m + 2 * bb_s AS BB_upper,
  bb_m - 2 * bb_s AS BB_lower,
  {S.div('(bb_m + 2 * bb_s) - (bb_m - 2 * bb_s)', 'bb_m')} AS BB_width,
  {S.div('close - MA7', 'MA7')} AS distance_ma7,
  {S.div('close - MA25', 'MA25')} AS distance_ma25,
  {S.div('close - MA99', 'MA99')} AS distance_ma99
FROM l2
"""
