"""Rows that earlier got lost or changed: unusual intervals, odd pages, numeric symbols, repeated upserts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barforge.functions import interval_seconds
from barforge.spec import FEATURE_COLUMNS, feature_type
from barforge.streaming import feature_upsert as FU

PAGES = "page_id bigint, symbol string, interval_name string, http_status int, fetched_at timestamp, body string"


def test_interval_names_are_parsed_or_refused(spark):
    names = spark.createDataFrame([("15m",), ("1d",), ("2w",), (None,)], "interval_name string")
    assert [r[0] for r in names.select(interval_seconds()).collect()] == [900, 86400, 1209600, None]
    with pytest.raises(Exception, match="unreadable interval name"):
        spark.createDataFrame([("daily",)], "interval_name string").select(interval_seconds()).collect()


def _features(spark, ts, value):
    row = spark.createDataFrame([("000001", "15m", ts)], "symbol string, interval_name string, ts bigint")
    return row.select("*", *[F.lit(value).cast("string").try_cast(feature_type(c)).alias(c) for c in FEATURE_COLUMNS])


def test_streamed_bars_revised_to_nothing_disappear(spark, tmp_path):
    columns = "symbol string, interval_name string, ts bigint, iso timestamp, open double, high double, low double, close double, volume double, trades bigint, arrival_id bigint"
    month = 31 * 86400

    def batch(*bars):
        return spark.createDataFrame([("000001", "1d", ts, None, *[price] * 5, 1, arrival) for ts, price, arrival in bars], columns)

    def stored():
        return {(r.symbol, r.ts): r.EMA12 for r in FU.read_features(spark, str(tmp_path)).collect()}

    FU.update_features(spark, batch((0, 1.0, 1), (86400, 1.0, 2), (month, 2.0, 3)), str(tmp_path))
    assert set(stored()) == {("000001", 0), ("000001", 86400), ("000001", month)}
    FU.update_features(spark, batch((month, float("nan"), 4)), str(tmp_path))
    assert set(stored()) == {("000001", 0), ("000001", 86400)}
    FU.update_features(spark, batch((month, 1.0, 5)), str(tmp_path))
    assert stored() == {("000001", 0): 1.0, ("000001", 86400): 1.0, ("000001", month): 1.0}
