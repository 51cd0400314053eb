"""Properties: results do not depend on input order, partitioning or block size."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barforge.operators import features as feat
from barforge.operators.sequence import INDEX, with_row_index
from barforge.plans.bar_jobs import clean_bars
from barforge.spec import FEATURE_COLUMNS


def _rows(df):
    return {(r.symbol, r.interval_name, r.ts): r for r in df.collect()}


def _same(a, b):
    assert set(a) == set(b)
    for k, r in a.items():
        s = b[k]
        for c in FEATURE_COLUMNS:
            x, y = r[c], s[c]
            if isinstance(x, float) and y is not None:
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)


def test_features_ignore_partitioning_and_block_size(spark, sf0001):
    bars = clean_bars(spark, sf0001)
    base = _rows(feat.feature_rows(bars.repartition(1), block_rows=2048))
    shuffled = bars.repartition(7, "ts").orderBy(F.rand(5))
    _same(base, _rows(feat.feature_rows(shuffled, block_rows=64)))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gaps=st.lists(st.sampled_from([1, 1, 1, 2, 5, 40]), min_size=1, max_size=120),
       bucket=st.sampled_from([1, 3, 16, 2048]))
def test_row_index_is_dense_for_any_gaps_and_bucket(spark, gaps, bucket):
    ts, t = [], 1704067200
    for g in gaps:
        t += 900 * g
        ts.append(t)
    df = spark.createDataFrame([("S", "15m", x) for x in ts], "symbol string, interval_name string, ts bigint")
    out = sorted((r.ts, r[INDEX]) for r in with_row_index(df, bucket_rows=bucket).collect())
    assert [i for _, i in out] == list(range(len(ts)))
    assert [x for x, _ in out] == ts
