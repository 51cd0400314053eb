"""Streaming bars that late prints correct; all prints are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from barforge.streaming import exact_bars

PRINTS = "trade_id long, symbol string, trade_time timestamp, price double, qty double, is_buyer_maker boolean, ingest_time timestamp"
START = dt.datetime(2025, 3, 31, 22, tzinfo=dt.timezone.utc)


def _prints() -> list[tuple]:
    """Prints in order of arrival: late ones, repeated ones, unusable ones, and copies that differ."""
    draw = random.Random(11)
    out = []
    for k in range(240):
        at = START + dt.timedelta(seconds=draw.randrange(5 * 3600))
        seen = at + dt.timedelta(seconds=draw.choice([0, 1, 5, 7200]))
        price = draw.choice([None, float("nan"), 0.0]) if k % 17 == 0 else 100 + draw.randrange(50) / 4
        one = (draw.randrange(200), draw.choice("AB"), at, price, None if k % 23 == 0 else float(draw.randrange(1, 9)), True, seen)
        out += [one] * draw.choice([1, 1, 1, 2])
        if k % 9 == 0:  # the same trade and moment of arrival, but another price and time
            out.append((*one[:2], at + dt.timedelta(seconds=draw.randrange(-4000, 4000)), 99.0, 2.0, False, seen))
    return sorted(out, key=lambda p: (p[6], draw.random()))


def _expected(prints: list[tuple]) -> dict[tuple, tuple]:
    best: dict[tuple, tuple] = {}
    for trade, symbol, at, price, qty, _, seen in prints:
        if price and price == price and qty:
            copy = (seen, at, price, qty)
            best[symbol, trade] = min(best.get((symbol, trade), copy), copy)
    bars: dict[tuple, list] = {}
    for (symbol, trade), (_, at, price, qty) in best.items():
        bars.setdefault((symbol, int(at.timestamp()) // 900 * 900), []).append((at, trade, price, qty))
    return {
        key: (min(t)[2], max(x[2] for x in t), min(x[2] for x in t), max(t)[2], sum(x[3] for x in t), len(t)) for key, t in bars.items()
    }


def _bars(spark, root):
    return {(r.symbol, r.ts): (r.open, r.high, r.low, r.close, r.volume, r.trades) for r in exact_bars.read_bars(spark, root).collect()}


@pytest.mark.parametrize("portions", [1, 4])
def test_bars_do_not_depend_on_the_portions(spark, tmp_path, portions):
    prints, root = _prints(), f"file://{tmp_path}/bars"
    size = -(-len(prints) // portions)
    for k in range(portions):
        exact_bars.count_batch(spark.createDataFrame(prints[k * size : (k + 1) * size], PRINTS), k, root)
    assert _bars(spark, root) == _expected(prints)


def test_batches_without_usable_prints(spark, tmp_path):
    root = f"file://{tmp_path}/bars"
    usable = spark.createDataFrame(_prints()[:40], PRINTS)
    exact_bars.count_batch(usable.withColumn("price", F.lit(0.0)), 0, root)
    exact_bars.count_batch(usable, 1, root)
    exact_bars.count_batch(usable.limit(0), 2, root)
    assert _bars(spark, root) == _expected(_prints()[:40])
