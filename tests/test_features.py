"""Feature queries against their cross-check SQL, and hand-checked series."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators import features as feat
from barforge.operators import training
from barforge.plans import bar_jobs as J
from tests.oracle import assert_same, duck

KEY = ["symbol", "interval_name", "ts"]

CASES = [
    (J.latest_bars, J.LATEST_BARS_QUERY_SQL),
    (J.bar_features, J.BAR_FEATURES_SQL),
    (J.candle_shape_features, J.CANDLE_SHAPE_SQL),
    (J.window_candle_features, J.WINDOW_CANDLE_SQL),
    (J.volume_window_features, J.VOLUME_WINDOW_SQL),
    (J.return_window_stats, J.RETURN_STATS_SQL),
    (J.return_volatility, J.VOLATILITY_SQL),
    (J.moving_averages, J.MOVING_AVERAGES_SQL),
    (J.ema_macd, J.EMA_MACD_SQL),
    (J.rsi_simple_mean, J.RSI_SQL),
    (J.bollinger_bands, J.BOLLINGER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_cross_check_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sql, sf001), KEY, rel=1e-8, abs_=1e-9)


def test_odd_tables(spark, odd):
    assert_same(J.bar_features(spark, odd), duck(J.BAR_FEATURES_SQL, odd), KEY, rel=1e-8, abs_=1e-9)


def ramp(spark, n=120, close=lambda i: 100.0 + i, volume=lambda i: 10.0, skip=(), spread=(0.5, 1.0, 1.0)):
    o, h, lo = spread
    rows = [("R", "15m", 1704067200 + 900 * i, close(i) - o, close(i) + h, close(i) - lo, close(i),
             volume(i), 5) for i in range(n) if i not in skip]
    df = spark.createDataFrame(
        rows, "symbol string, interval_name string, ts bigint, open double, high double, low double, "
              "close double, volume double, trades bigint")
    return df.withColumn("iso", F.timestamp_seconds("ts"))


def by_i(df):
    return {(r.ts - 1704067200) // 900: r for r in df.collect()}


@pytest.mark.parametrize("block", [7, 50, 2048])
def test_ramp_values_any_block(spark, block):
    r = by_i(feat.feature_rows(ramp(spark), block_rows=block))
    x = r[98]
    assert (x.window_open, x.window_high, x.window_low) == (182.5, 199.0, 182.0)
    assert math.isclose(x.close_position, 16 / 17)
    assert (x.MA7, x.MA25, x.MA99, x.RSI) == (195.0, 186.0, 149.0, 100.0)
    assert math.isclose(x.BB_upper, 188.5 + 2 * math.sqrt(35))
    assert math.isclose(x.EMA12, 192.500000427, abs_tol=1e-9)
    assert math.isclose(x.EMA26, 185.506627992, abs_tol=1e-9)
    assert math.isclose(x.MACD_signal, 6.990254516, abs_tol=1e-9)
    assert r[0].EMA12 == 100.0 and math.isclose(r[1].EMA12, 100.153846, abs_tol=1e-6)
    assert r[0].MACD == 0.0 and math.isclose(r[1].MACD, 0.079772, abs_tol=1e-6)
    assert math.isclose(r[1].MACD_signal, 0.015954, abs_tol=1e-6)
    complete = sorted(i for i, row in r.items() if all(row[c] is not None for c in feat.FEATURE_COLUMNS))
    assert complete == list(range(98, 120))


def test_flat_and_falling(spark):
    flat = by_i(feat.feature_rows(ramp(spark, close=lambda i: 100.0, spread=(0.0, 0.0, 0.0))))
    assert all(flat[i].RSI == 50.0 for i in range(14, 120))
    assert flat[13].RSI is None
    assert all(flat[i].close_position is None for i in range(120))
    assert all(flat[i].up_candle == 0 for i in range(120))
    assert not any(all(flat[i][c] is not None for c in feat.FEATURE_COLUMNS) for i in range(120))
    falling = by_i(feat.feature_rows(ramp(spark, close=lambda i: 300.0 - i)))
    assert all(falling[i].RSI == 0.0 for i in range(14, 120))


def test_zero_volume(spark):
    r = by_i(feat.feature_rows(ramp(spark, volume=lambda i: 0.0 if i == 100 else 10.0)))
    assert r[100].volume_change == -1.0
    assert r[101].volume_change is None


def test_series_do_not_interact(spark):
    a = ramp(spark)
    b = ramp(spark, close=lambda i: 50.0 + (i % 7)).withColumn("symbol", F.lit("S"))
    both = feat.feature_rows(a.unionByName(b), block_rows=50).where("symbol = 'R'")
    alone = feat.feature_rows(a, block_rows=50)
    assert sorted(both.collect()) == sorted(alone.collect())


def test_future_bar_changes_no_earlier_row(spark):
    base = feat.feature_rows(ramp(spark), block_rows=50).where("ts < 1704067200 + 900 * 110")
    changed = feat.feature_rows(ramp(spark, close=lambda i: 100.0 + i + (7.0 if i == 110 else 0.0)), block_rows=50)
    assert sorted(base.collect()) == sorted(changed.where("ts < 1704067200 + 900 * 110").collect())


def test_truncated_ema_matches_exact_early_and_is_close_later(spark):
    bars = ramp(spark, n=700, close=lambda i: 100.0 + math.sin(i / 5.0) * 10)
    exact = {r.ts: r for r in feat.ema_macd(bars, block_rows=64).collect()}
    trunc = {r.ts: r for r in feat.ema_truncated_history(bars, history_rows=512, block_rows=64).collect()}
    for ts, t in trunc.items():
        e = exact[ts]
        for c in ("EMA12", "EMA26", "MACD", "MACD_signal"):
            assert abs(t[c] - e[c]) <= 1e-9 * 110.0, (ts, c)


@pytest.mark.parametrize("block_rows", [7, 64])
def test_truncated_ema_sees_only_its_last_rows(spark, block_rows):
    rng = np.random.default_rng(8)
    close = {s: np.exp(rng.normal(size=n).cumsum() / 10) * 50 for s, n in (("A", 150), ("B", 9))}
    bars = spark.createDataFrame([(s, "15m", 900 * k, float(x)) for s, xs in close.items() for k, x in enumerate(xs)],
                                 "symbol string, interval_name string, ts long, close double")
    got = feat.ema_truncated_history(bars, history_rows=16, block_rows=block_rows).collect()
    assert len(got) == 159
    for r in got:
        at = r.ts // 900
        seen = close[r.symbol][max(0, at - 15) : at + 1]
        e12, e26, signal = seen[0], seen[0], 0.0
        for x in seen[1:]:
            e12, e26 = e12 + 2 / 13 * (x - e12), e26 + 2 / 27 * (x - e26)
            signal += 0.2 * (e12 - e26 - signal)
        assert (r.EMA12, r.EMA26, r.MACD, r.MACD_signal) == pytest.approx((e12, e26, e12 - e26, signal), abs=1e-9)


def _columns_read(df):
    """The scans of the executed plan, with all columns that they read."""
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", 1000)
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Scan" in line]


def test_labels_need_no_features(spark):
    rows = training.training_rows(ramp(spark, 400, close=lambda i: 100 + 5 * math.sin(i / 9)))
    counts = rows.groupBy("label").count()
    assert {r.label for r in counts.collect()} == {0, 1}
    assert not [scan for scan in _columns_read(counts) if "BB_upper" in scan]
