"""Expanding-window walk-forward folds over the labelled rows of each series.

With ``n`` labelled rows, ``k`` folds and a gap of ``g`` rows: ``size = n //
(k + 1)``; fold ``f`` (1-based) tests rows ``start <= i < start + size`` with
``start = n - (k - f + 1) * size`` and trains on ``i < start - g``.  The gap
counts labelled rows, not time.  A series whose first training set would be
empty gets no folds.  Each row's folds follow from its position and the
series' size alone, so assignment is a per-row expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.operators.labels import COMPLETE_INDEX
from barforge.operators.sequence import DEFAULT_BLOCK_ROWS, with_row_index
from barforge.spec import FOLD_GAP, N_FOLDS, SERIES_KEY

LABELLED_INDEX = "_li"
LABELLED_COUNT = "_n"


def labelled_rows(labelled: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Rows with a label, numbered ``_li`` in time order, with the series count ``_n``."""
    rows = labelled.where(F.col("target_up_4h").isNotNull())
    return with_row_index(
        rows, order="ts", bucket=F.floor(F.col(COMPLETE_INDEX) / block_rows),
        index=LABELLED_INDEX, total=LABELLED_COUNT,
    )


def cv_ready(n: Column, k: int = N_FOLDS, gap: int = FOLD_GAP) -> Column:
    """True when the first training set of the walk-forward split is non-empty."""
    return (n - F.floor(n / (k + 1)) * k) > gap


def assign_folds(rows: DataFrame, k: int = N_FOLDS, gap: int = FOLD_GAP,
                 index: str = LABELLED_INDEX, count: str = LABELLED_COUNT) -> DataFrame:
    """One row per (row, fold) membership with ``fold`` and ``role`` ('train'/'test')."""
    i, n = F.col(index), F.col(count)
    size = F.floor(n / (k + 1))
    f = F.col("fold")
    start = n - (F.lit(k) - f + 1) * size
    role = F.when((i >= start) & (i < start + size), F.lit("test")).when(i < start - gap, F.lit("train"))
    return (
        rows.where(cv_ready(n, k, gap))
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("role", role)
        .where(F.col("role").isNotNull())
        .withColumn("fold", F.col("fold").cast("int"))
    )


def fold_extents(assigned: DataFrame) -> DataFrame:
    """Training and test time bounds and sizes per (series, fold)."""
    tr = F.col("role") == "train"
    te = F.col("role") == "test"
    return assigned.groupBy(*SERIES_KEY, "fold").agg(
        F.min(F.when(tr, F.col("iso"))).alias("train_from"),
        F.max(F.when(tr, F.col("iso"))).alias("train_to"),
        F.min(F.when(te, F.col("iso"))).alias("test_from"),
        F.max(F.when(te, F.col("iso"))).alias("test_to"),
        F.count_if(tr).cast("bigint").alias("train_size"),
        F.count_if(te).cast("bigint").alias("test_size"),
    )


def folds_sql(labels_sql: str, k: int = N_FOLDS, gap: int = FOLD_GAP) -> str:
    """Cross-check SQL: fold memberships of the labelled rows of ``labels_sql``."""
    return f"""
WITH lab AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval_name ORDER BY ts) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, interval_name) AS n
  FROM ({labels_sql}) WHERE target_up_4h IS NOT NULL
),
f AS (SELECT *, CAST(unnest(range(1, {k + 1})) AS INTEGER) AS fold FROM lab
      WHERE n - {k} * (n // {k + 1}) > {gap})
SELECT *, CASE WHEN i >= n - ({k} - fold + 1) * (n // {k + 1}) AND i < n - ({k} - fold + 1) * (n // {k + 1}) + n // {k + 1}
               THEN 'test'
               WHEN i < n - ({k} - fold + 1) * (n // {k + 1}) - {gap} THEN 'train' END AS role
FROM f
"""
