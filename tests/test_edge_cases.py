"""Small hand-checked cases for labels, folds, metrics, bars and the feature store."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import Row
from pyspark.sql import functions as F
from barforge.operators import folds as FD
from barforge.operators import metrics as M
from barforge.operators.labels import COMPLETE_INDEX, with_direction_labels
from barforge.operators.sequence import INDEX, with_row_index
from barforge.sources.candles import latest_bars
from barforge.spec import FEATURE_COLUMNS

T0 = 1704067200


def _labelled(spark, closes_by_series, skip=()):
    rows = []
    for s, closes in closes_by_series.items():
        k = 0
        for i, c in enumerate(closes):
            if i in skip:
                continue
            rows.append((s, "15m", T0 + 900 * i, float(c), k))
            k += 1
    df = spark.createDataFrame(rows, f"symbol string, interval_name string, ts bigint, close double, {COMPLETE_INDEX} bigint")
    return with_direction_labels(df.withColumn("iso", F.timestamp_seconds("ts")))


def test_dead_zone_is_strict(spark):
    futures = {"a": 100.2, "b": 100.15, "c": 100.1, "d": 99.85, "e": 99.8}
    series = {k: [100.0] + [100.0] * 15 + [f] for k, f in futures.items()}
    out = {r.symbol: r.target_up_4h for r in _labelled(spark, series).where("ts = %d" % T0).collect()}
    assert out == {"a": 1, "b": 1, "c": None, "d": 0, "e": 0}


def test_gap_voids_horizons_across_it(spark):
    closes = [100.0 + i for i in range(120)]
    lab = _labelled(spark, {"r": closes}, skip={60}).collect()
    invalid = sorted((r.ts - T0) // 900 for r in lab if not r.valid_future_window)
    assert invalid == list(range(44, 60)) + list(range(104, 120))


def test_latest_delivery_wins_without_fallback(spark):
    rows = [Row(arrival_id=1, symbol="S", interval_name="15m", ts=T0, iso=dt.datetime(2024, 1, 1), open=1.0, high=2.0,
                low=0.5, close=1.5, volume=3.0, trades=4),
            Row(arrival_id=2, symbol="S", interval_name="15m", ts=T0, iso=dt.datetime(2024, 1, 1), open=1.0, high=2.0,
                low=0.5, close=1.7, volume=3.0, trades=4),
            Row(arrival_id=3, symbol="S", interval_name="15m", ts=T0 + 900, iso=dt.datetime(2024, 1, 1, 0, 15),
                open=1.0, high=2.0, low=0.5, close=1.6, volume=3.0, trades=None),
            Row(arrival_id=4, symbol="S", interval_name="15m", ts=T0 + 900, iso=dt.datetime(2024, 1, 1, 0, 15),
                open=1.0, high=float("nan"), low=0.5, close=1.6, volume=3.0, trades=None)]
    out = latest_bars(spark.createDataFrame(rows)).collect()
    assert [(r.ts, r.close, r.arrival_id) for r in out] == [(T0, 1.7, 2)]


def _fold_sizes(spark, n):
    rows = spark.createDataFrame([("S", "15m", i, n, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=15 * i))
                                  for i in range(n)], "symbol string, interval_name string, _li bigint, _n bigint, iso timestamp")
    ext = FD.fold_extents(FD.assign_folds(rows)).orderBy("fold").collect()
    return [(r.train_size, r.test_size) for r in ext]


def test_walk_forward_fold_sizes(spark):
    assert _fold_sizes(spark, 120) == [(4, 20), (24, 20), (44, 20), (64, 20), (84, 20)]
    assert _fold_sizes(spark, 96) == []
    sizes = _fold_sizes(spark, 26947)
    assert [t for t, _ in sizes] == [4476, 8967, 13458, 17949, 22440]
    assert {s for _, s in sizes} == {4491}


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([("g", 0, 0.1), ("g", 0, 0.4), ("g", 1, 0.4), ("g", 1, 0.8), ("h", 1, 0.3)],
                               "grp string, label int, score double")
    out = {r.grp: r.roc_auc for r in M.roc_auc(df, ["grp"]).collect()}
    assert out["g"] == 0.875 and out["h"] is None


def test_metrics_from_published_counts(spark):
    counts = spark.createDataFrame([("f", 1161, 1109, 1184, 1037)], "g string, tn bigint, fp bigint, fn bigint, tp bigint")
    r = M.metrics_from_counts(counts, ["g"]).first()
    assert round(r.accuracy, 6) == 0.489423
    assert round(r.balanced_accuracy, 6) == 0.489180
    assert round(r.macro_f1, 6) == 0.489034
    assert r.roc_auc == r.balanced_accuracy


def test_class_never_predicted(spark):
    pred = spark.createDataFrame([("g", 0, 1), ("g", 1, 1)], "g string, label int, prediction int")
    r = M.metrics_from_counts(M.confusion_counts(pred, ["g"]), ["g"]).first()
    assert r.precision_giam == 0.0
    assert math.isclose(r.macro_f1, 1 / 3)


def test_classification_report_rows(spark):
    counts = spark.createDataFrame([("s", 3, 1, 2, 4)], "g string, tn bigint, fp bigint, fn bigint, tp bigint")
    rep = {r.row_label: r for r in M.classification_report(counts, ["g"]).collect()}
    assert set(rep) == {"giam", "tang", "accuracy", "macro avg", "weighted avg"}
    assert rep["giam"].support == 4 and rep["tang"].support == 6 and rep["accuracy"].support == 10
    assert math.isclose(rep["accuracy"].f1_score, 0.7)
    assert math.isclose(rep["macro avg"].precision, (3 / 5 + 4 / 5) / 2)


def _store(spark):
    return spark.createDataFrame(
        [(10, "S", "15m", T0, 1.0, "50.5"), (11, "S", "15m", T0 + 900, 2.0, " 40 ")],
        "id bigint, symbol string, interval_name string, ts bigint, ma7 double, rsi string")


def _incoming(spark, rows):
    cols = ["symbol", "interval_name", "ts"] + list(FEATURE_COLUMNS)
    data = []
    for ts, ma7 in rows:
        values = {c: 1.0 for c in FEATURE_COLUMNS}
        values.update(iso=dt.datetime(2024, 1, 1), trades=1, up_candle=1, MA7=ma7, RSI=55.0)
        data.append(tuple(["S", "15m", ts] + [values[c] for c in FEATURE_COLUMNS]))
    schema = ", ".join(f"`{c}` {'string' if c in ('symbol', 'interval_name') else 'bigint' if c in ('ts', 'trades') else 'timestamp' if c == 'iso' else 'int' if c == 'up_candle' else 'double'}" for c in cols)
    return spark.createDataFrame(data, schema)


def test_row_index_is_dense_and_ordered(spark):
    rnd = random.Random(7)
    data = []
    for s in ("A", "B"):
        t = T0
        for _ in range(500):
            t += 900 * rnd.choice([1, 1, 1, 2, 30])
            data.append((s, "15m", t))
    df = spark.createDataFrame(data, "symbol string, interval_name string, ts bigint")
    out = with_row_index(df, bucket_rows=16, total="n").collect()
    for s in ("A", "B"):
        got = sorted((r.ts, r[INDEX], r.n) for r in out if r.symbol == s)
        assert [i for _, i, _ in got] == list(range(500))
        assert {n for _, _, n in got} == {500}


def test_auc_matches_pairwise_count_across_range_partitions(spark):
    rnd = random.Random(11)
    data = [("g%d" % (i % 3), rnd.randint(0, 1), float(rnd.randint(0, 40))) for i in range(900)]
    df = spark.createDataFrame(data, "grp string, label int, score double")
    got = {r.grp: r.roc_auc for r in M.roc_auc(df, ["grp"], partitions=7).collect()}
    for g in ("g0", "g1", "g2"):
        pos = [s for gg, y, s in data if gg == g and y == 1]
        neg = [s for gg, y, s in data if gg == g and y == 0]
        u = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert math.isclose(got[g], u / (len(pos) * len(neg)))
