"""Direction labels: the close 16 complete rows ahead, a gap check and a dead zone.

Labels are assigned after incomplete feature rows are dropped, so the
horizon counts complete rows; it is valid only when the row 16 ahead is
exactly 16 bar lengths later, which voids labels across gaps and for the
last 16 rows.  The lookahead is an equi-join on the dense position of
complete rows (``position + 16``), so it is hash-distributed on
``(series, position)`` and a long series never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.functions import all_finite, interval_seconds, safe_div
from barforge.operators.sequence import DEFAULT_BLOCK_ROWS, INDEX, reuse, with_row_index
from barforge.spec import DEAD_ZONE, FEATURE_COLUMNS, HORIZON_BARS, SERIES_KEY

COMPLETE_INDEX = "_ci"
LABEL_OUTPUT = ("symbol", "interval_name", "ts", "iso", "close", "future_time", "future_close_4h",
                "valid_future_window", "future_return_4h", "target_up_4h")


def complete_rows(features: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Key, ``iso`` and ``close`` of the rows with all 46 contract columns present and finite, numbered.

    ``features`` must carry the dense bar position ``_i``; complete rows get
    their own dense position ``_ci``, bucketed by the bar position so each
    ranking group holds at most ``block_rows`` rows.  Labels need no other
    column; ``_i`` leads back to the features.
    """
    complete = features.where(all_finite(FEATURE_COLUMNS)).select(*SERIES_KEY, "ts", "iso", "close", INDEX)
    return with_row_index(
        complete, order="ts", bucket=F.floor(F.col(INDEX) / block_rows), index=COMPLETE_INDEX
    )


def with_direction_labels(
    complete: DataFrame,
    horizon: int = HORIZON_BARS,
    dead_zone: float = DEAD_ZONE,
    index: str = COMPLETE_INDEX,
) -> DataFrame:
    """Add the five label columns to numbered complete rows."""
    key = list(SERIES_KEY)
    complete = reuse(complete)
    ahead = complete.select(
        *key,
        (F.col(index) - horizon).alias(index),
        F.col("ts").alias("_future_ts"),
        F.col("iso").alias("future_time"),
        F.col("close").alias("future_close_4h"),
    )
    joined = complete.join(ahead, on=key + [index], how="left")
    step = interval_seconds("interval_name")
    valid = F.coalesce(F.col("_future_ts") - F.col("ts") == step * horizon, F.lit(False))
    ret = safe_div(F.col("future_close_4h"), F.col("close")) - 1
    z = F.lit(float(dead_zone))
    target = F.when(valid & (ret > z), F.lit(1)).when(valid & (ret < -z), F.lit(0)).cast("int")
    return (
        joined.withColumn("valid_future_window", valid)
        .withColumn("future_return_4h", ret)
        .withColumn("target_up_4h", target)
        .drop("_future_ts")
    )


def direction_labels(features: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One labelled row per complete feature row."""
    return with_direction_labels(complete_rows(features, block_rows)).select(*LABEL_OUTPUT)


def label_sql(features_sql: str, horizon: int = HORIZON_BARS, dead_zone: float = DEAD_ZONE) -> str:
    """Cross-check SQL: complete rows of ``features_sql`` with the five label columns."""
    from barforge.functions import sql as S

    complete = " AND ".join(S.finite(c) if c not in ("iso",) else f"{c} IS NOT NULL" for c in FEATURE_COLUMNS)
    return f"""
WITH c AS (SELECT * FROM ({features_sql}) WHERE {complete}),
l AS (
  SELECT *,
    lead(ts, {horizon}) OVER (PARTITION BY symbol, interval_name ORDER BY ts) AS f_ts,
    lead(iso, {horizon}) OVER (PARTITION BY symbol, interval_name ORDER BY ts) AS future_time,
    lead(close, {horizon}) OVER (PARTITION BY symbol, interval_name ORDER BY ts) AS future_close_4h
  FROM c
)
SELECT *,
  coalesce(f_ts - ts = {horizon} * {S.step()}, false) AS valid_future_window,
  {S.div('future_close_4h', 'close')} - 1 AS future_return_4h,
  CAST(CASE WHEN coalesce(f_ts - ts = {horizon} * {S.step()}, false) AND future_close_4h / close - 1 > {dead_zone!r}::DOUBLE THEN 1
            WHEN coalesce(f_ts - ts = {horizon} * {S.step()}, false) AND future_close_4h / close - 1 < -{dead_zone!r}::DOUBLE THEN 0
       END AS INTEGER) AS target_up_4h
FROM l
"""
