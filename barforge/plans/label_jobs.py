"""Runnable labelling, fold and baseline-evaluation queries over candle history.

Each function takes a session and the folder holding the input tables; the
``*_SQL`` constants restate the deterministic results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions import all_finite
from barforge.operators import folds as FD
from barforge.operators import forecast as FC
from barforge.operators import labels as L
from barforge.operators import metrics as M
from barforge.operators import segments as SG
from barforge.operators import training as TR
from barforge.operators.features import feature_rows
from barforge.plans.bar_jobs import BAR_FEATURES_SQL, clean_bars
from barforge.plans.tables import table
from barforge.spec import (
    BASELINE_MODEL,
    EXTENT_COLUMNS,
    METRIC_COLUMNS,
    MODEL_FEATURES,
    N_FOLDS,
    PRICE_COLUMNS,
    SERIES_KEY,
)

KEY = list(SERIES_KEY)


def direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Forward close, horizon validity, forward return and dead-zone class per complete row."""
    return L.direction_labels(feature_rows(clean_bars(spark, folder), with_index=True))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label value (NULL included) and each class's share of labelled rows."""
    lab = direction_labels(spark, folder)
    counts = lab.groupBy(*KEY, "target_up_4h").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    labelled = F.sum(F.when(F.col("target_up_4h").isNotNull(), F.col("n"))).over(Window.partitionBy(*KEY))
    return counts.withColumn(
        "share", F.when(F.col("target_up_4h").isNotNull(), F.col("n") / labelled)
    ).select(*KEY, "target_up_4h", "n", "share")


def trainability(labels: DataFrame) -> DataFrame:
    """Labelled rows, distinct classes, and whether the series can be trained and cross-validated."""
    agg = labels.groupBy(*KEY).agg(
        F.count("target_up_4h").cast("bigint").alias("labelled"),
        F.count_distinct("target_up_4h").cast("int").alias("classes"),
    )
    trainable = (F.col("labelled") > 0) & (F.col("classes") == 2)
    return agg.select(*KEY, "labelled", "classes", trainable.alias("trainable"),
                      (trainable & FD.cv_ready(F.col("labelled"))).alias("cv_ready"))


def trainability_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: can it be trained, and do five walk-forward folds with gap 16 fit."""
    return trainability(direction_labels(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return TR.training_rows(clean_bars(spark, folder))


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 45 model features and the integer label of every labelled row."""
    return TR.training_matrix(training_rows(spark, folder))


def walk_forward_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test membership of labelled rows in five walk-forward folds."""
    return FD.assign_folds(training_rows(spark, folder)).select(*KEY, "fold", "ts", "role")


def fold_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Time bounds and sizes of each fold's training and test rows."""
    return SG.fold_extents(training_rows(spark, folder))


def momentum_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The momentum rule's prediction and probabilities for every labelled row."""
    rows = TR.momentum_prediction(training_rows(spark, folder))
    return rows.select(*KEY, "ts", "label", "prediction", "prob_down", "prob_up")


def baseline_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the momentum rule on each walk-forward test fold."""
    return baseline_counts(training_rows(spark, folder))


def baseline_counts(rows: DataFrame) -> DataFrame:
    return M.confusion_counts(TR.momentum_prediction(SG.tested(rows)), KEY + ["fold"])


def fold_metrics(counts: DataFrame, extents: DataFrame, model: str, auc: DataFrame | None = None) -> DataFrame:
    """Ten metrics and fold extents per (series, fold) for one model."""
    metrics = M.metrics_from_counts(counts, KEY + ["fold"])
    if auc is not None:
        metrics = metrics.drop("roc_auc").join(auc.select(*KEY, "fold", "roc_auc"), on=KEY + ["fold"], how="left")
    return metrics.join(extents, on=KEY + ["fold"], how="inner").select(
        *KEY, F.lit(model).alias("model"), "fold", *EXTENT_COLUMNS, *METRIC_COLUMNS
    )


def baseline_fold_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The momentum rule scored on every walk-forward fold, with the fold extents."""
    rows = training_rows(spark, folder)
    return fold_metrics(baseline_counts(rows), SG.fold_extents(rows), BASELINE_MODEL)


def cv_summary(detail: DataFrame) -> DataFrame:
    """Mean of each metric over folds per (series, model), skipping NULL."""
    return detail.groupBy(*KEY, "model").agg(*[F.avg(c).alias(c) for c in METRIC_COLUMNS])


def baseline_cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The momentum rule's fold metrics averaged per series."""
    return cv_summary(baseline_fold_metrics(spark, folder))


def baseline_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of the momentum rule on each series' last fold."""
    counts = baseline_confusion_matrix(spark, folder).where(F.col("fold") == N_FOLDS)
    return M.classification_report(counts, KEY)


def momentum_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC of the 16-bar window return as a score for the direction, per test fold."""
    return M.roc_auc(SG.tested(training_rows(spark, folder)).withColumn("score", F.col("window_return")), KEY + ["fold"])


def standardize_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold feature means and population deviations from training rows only."""
    return TR.standardize_folds(training_rows(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of every feature over each fold's training rows against its test rows."""
    return SG.feature_drift(SG.with_roles(training_rows(spark, folder)), MODEL_FEATURES)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights and the boosting positive weight per fold (fold 0 = all rows)."""
    return TR.class_weights(training_rows(spark, folder))


def latest_complete_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' newest bar with all 45 model features, the row to forecast from."""
    return FC.latest_complete_rows(feature_rows(clean_bars(spark, folder)))


def baseline_forecast_newest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """The momentum rule's forecast for each series' newest complete bar, with windows."""
    return FC.baseline_forecast(latest_complete_row(spark, folder))


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, distinct and clean bars, extent, null values, complete and labelled rows per series."""
    candles = table(spark, folder, "candles")
    values = list(PRICE_COLUMNS) + ["trades"]
    bad = sum((F.when(all_finite([c]), 0).otherwise(1) for c in values), F.lit(0))
    raw = candles.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("ts").cast("bigint").alias("bars"),
        F.sum(bad).cast("bigint").alias("null_values"),
    )
    bars = clean_bars(spark, folder)
    clean = bars.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("clean_bars"),
        F.min("iso").alias("first_iso"), F.max("iso").alias("last_iso"),
    )
    lab = L.with_direction_labels(L.complete_rows(feature_rows(bars, with_index=True)))
    done = lab.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("complete_rows"),
        F.count("target_up_4h").cast("bigint").alias("labelled_rows"),
    )
    out = raw.join(clean, on=KEY, how="left").join(done, on=KEY, how="left")
    return out.select(
        *KEY, "deliveries", "bars", F.coalesce("clean_bars", F.lit(0)).cast("bigint").alias("clean_bars"),
        "first_iso", "last_iso", "null_values",
        F.coalesce("complete_rows", F.lit(0)).cast("bigint").alias("complete_rows"),
        F.coalesce("labelled_rows", F.lit(0)).cast("bigint").alias("labelled_rows"),
    )


# Cross-check SQL ---------------------------------------------------------------

_LABELLED_FULL_SQL = L.label_sql(BAR_FEATURES_SQL)
DIRECTION_LABELS_SQL = f"SELECT {', '.join(L.LABEL_OUTPUT)} FROM ({_LABELLED_FULL_SQL})"

LABEL_DISTRIBUTION_SQL = f"""
SELECT symbol, interval_name, target_up_4h, n,
  CASE WHEN target_up_4h IS NOT NULL THEN
    n / sum(CASE WHEN target_up_4h IS NOT NULL THEN n END) OVER (PARTITION BY symbol, interval_name) END AS share
FROM (SELECT symbol, interval_name, target_up_4h, count(*) AS n FROM ({DIRECTION_LABELS_SQL}) GROUP BY ALL)
"""

TRAINABILITY_CHECK_SQL = f"""
SELECT symbol, interval_name, labelled, classes,
  labelled > 0 AND classes = 2 AS trainable,
  labelled > 0 AND classes = 2 AND labelled - 5 * (labelled // 6) > 16 AS cv_ready
FROM (SELECT symbol, interval_name, count(target_up_4h) AS labelled,
             CAST(count(DISTINCT target_up_4h) AS INTEGER) AS classes
      FROM ({DIRECTION_LABELS_SQL}) GROUP BY ALL)
"""

TRAINING_MATRIX_SQL = f"""
SELECT symbol, interval_name, ts, {', '.join(MODEL_FEATURES)}, CAST(target_up_4h AS INTEGER) AS label
FROM ({_LABELLED_FULL_SQL}) WHERE target_up_4h IS NOT NULL
"""

_FOLDS_SQL = FD.folds_sql(_LABELLED_FULL_SQL)
WALK_FORWARD_FOLDS_SQL = f"SELECT symbol, interval_name, fold, ts, role FROM ({_FOLDS_SQL}) WHERE role IS NOT NULL"

FOLD_EXTENTS_SQL = f"""
SELECT symbol, interval_name, fold,
  min(iso) FILTER (WHERE role = 'train') AS train_from, max(iso) FILTER (WHERE role = 'train') AS train_to,
  min(iso) FILTER (WHERE role = 'test') AS test_from, max(iso) FILTER (WHERE role = 'test') AS test_to,
  count(*) FILTER (WHERE role = 'train') AS train_size, count(*) FILTER (WHERE role = 'test') AS test_size
FROM ({_FOLDS_SQL}) WHERE role IS NOT NULL GROUP BY ALL
"""

MOMENTUM_BASELINE_SQL = f"""
SELECT symbol, interval_name, ts, CAST(target_up_4h AS INTEGER) AS label,
  CAST(CASE WHEN window_return > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
  CASE WHEN window_return > 0 THEN 0.0 ELSE 1.0 END AS prob_down,
  CASE WHEN window_return > 0 THEN 1.0 ELSE 0.0 END AS prob_up
FROM ({_LABELLED_FULL_SQL}) WHERE target_up_4h IS NOT NULL
"""

BASELINE_CONFUSION_MATRIX_SQL = f"""
SELECT symbol, interval_name, fold,
  count(*) FILTER (WHERE target_up_4h = 0 AND NOT window_return > 0) AS tn,
  count(*) FILTER (WHERE target_up_4h = 0 AND window_return > 0) AS fp,
  count(*) FILTER (WHERE target_up_4h = 1 AND NOT window_return > 0) AS fn,
  count(*) FILTER (WHERE target_up_4h = 1 AND window_return > 0) AS tp
FROM ({_FOLDS_SQL}) WHERE role = 'test' GROUP BY ALL
"""


def _metrics_sql(counts_sql: str) -> str:
    def r0(a: str, b: str) -> str:
        return f"(CASE WHEN ({b}) > 0 THEN ({a}) / ({b}) ELSE 0.0 END)"

    return f"""
SELECT *,
  (tn + tp) / (tn + fp + fn + tp) AS accuracy,
  (CASE WHEN tn + fp > 0 THEN {r0('tn', 'tn + fp')} ELSE 0 END + CASE WHEN fn + tp > 0 THEN {r0('tp', 'fn + tp')} ELSE 0 END)
    / NULLIF((CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END) + (CASE WHEN fn + tp > 0 THEN 1 ELSE 0 END), 0) AS balanced_accuracy,
  (CASE WHEN tn + fp + tn + fn > 0 THEN {r0('2 * tn', '2 * tn + fp + fn')} ELSE 0 END
   + CASE WHEN fn + tp + fp + tp > 0 THEN {r0('2 * tp', '2 * tp + fp + fn')} ELSE 0 END)
    / NULLIF((CASE WHEN tn + fp + tn + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN fn + tp + fp + tp > 0 THEN 1 ELSE 0 END), 0)
    AS macro_f1,
  {r0('tn', 'tn + fn')} AS precision_giam, {r0('tn', 'tn + fp')} AS recall_giam, {r0('2 * tn', '2 * tn + fp + fn')} AS f1_giam,
  {r0('tp', 'tp + fp')} AS precision_tang, {r0('tp', 'tp + fn')} AS recall_tang, {r0('2 * tp', '2 * tp + fp + fn')} AS f1_tang
FROM ({counts_sql})
"""


BASELINE_FOLD_METRICS_SQL = f"""
SELECT m.symbol, m.interval_name, 'Random Walk' AS model, m.fold,
  e.train_from, e.train_to, e.test_from, e.test_to, e.train_size, e.test_size,
  accuracy, balanced_accuracy, macro_f1,
  CASE WHEN tn + fp > 0 AND fn + tp > 0 THEN balanced_accuracy END AS roc_auc,
  precision_giam, recall_giam, f1_giam, precision_tang, recall_tang, f1_tang
FROM ({_metrics_sql(BASELINE_CONFUSION_MATRIX_SQL)}) m JOIN ({FOLD_EXTENTS_SQL}) e USING (symbol, interval_name, fold)
"""

BASELINE_CV_SUMMARY_SQL = f"""
SELECT symbol, interval_name, model, {', '.join(f'avg({c}) AS {c}' for c in METRIC_COLUMNS)}
FROM ({BASELINE_FOLD_METRICS_SQL}) GROUP BY ALL
"""

MOMENTUM_SCORE_AUC_SQL = f"""
WITH t AS (SELECT symbol, interval_name, fold, target_up_4h AS y, window_return AS s
           FROM ({_FOLDS_SQL}) WHERE role = 'test'),
pairs AS (
  SELECT p.symbol, p.interval_name, p.fold,
         sum(CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END) AS u
  FROM t p JOIN t n ON p.symbol = n.symbol AND p.interval_name = n.interval_name AND p.fold = n.fold
  WHERE p.y = 1 AND n.y = 0 GROUP BY ALL
),
c AS (SELECT symbol, interval_name, fold, count(*) FILTER (WHERE y = 1) AS positives,
             count(*) FILTER (WHERE y = 0) AS negatives FROM t GROUP BY ALL)
SELECT c.symbol, c.interval_name, c.fold, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN u / (positives * negatives) END AS roc_auc
FROM c LEFT JOIN pairs USING (symbol, interval_name, fold)
"""

STANDARDIZE_FOLDS_SQL = f"""
WITH tr AS (SELECT * FROM ({_FOLDS_SQL}) WHERE role = 'train'),
u AS (UNPIVOT tr ON {', '.join(f'CAST({c} AS DOUBLE) AS {c}' if c in ('trades', 'up_candle') else c for c in MODEL_FEATURES)}
      INTO NAME feature VALUE x)
SELECT symbol, interval_name, fold, feature, avg(x) AS mean,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM u GROUP BY ALL
"""

_DRIFT_FEATURES = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in MODEL_FEATURES)
FEATURE_DRIFT_REPORT_SQL = f"""
WITH u AS (UNPIVOT (SELECT symbol, interval_name, fold, role, {_DRIFT_FEATURES} FROM ({_FOLDS_SQL}) WHERE role IS NOT NULL)
           ON {', '.join(MODEL_FEATURES)} INTO NAME feature VALUE x),
g AS (
  SELECT symbol, interval_name, fold, feature,
    avg(x) FILTER (WHERE role = 'train') AS train_mean, avg(x) FILTER (WHERE role = 'test') AS test_mean,
    CASE WHEN min(x) FILTER (WHERE role = 'train') = max(x) FILTER (WHERE role = 'train') THEN 0
         ELSE stddev_pop(x) FILTER (WHERE role = 'train') END AS train_std,
    CASE WHEN min(x) FILTER (WHERE role = 'test') = max(x) FILTER (WHERE role = 'test') THEN 0
         ELSE stddev_pop(x) FILTER (WHERE role = 'test') END AS test_std
  FROM u GROUP BY ALL
)
SELECT symbol, interval_name, fold, feature, train_mean, train_std, test_mean, test_std,
  (test_mean - train_mean) / nullif(train_std, 0) AS mean_shift, test_std / nullif(train_std, 0) AS std_ratio
FROM g
"""

CLASS_WEIGHTS_SQL = f"""
WITH tr AS (
  SELECT symbol, interval_name, fold, target_up_4h AS y FROM ({_FOLDS_SQL}) WHERE role = 'train'
  UNION ALL
  SELECT symbol, interval_name, 0 AS fold, target_up_4h AS y FROM ({_LABELLED_FULL_SQL}) WHERE target_up_4h IS NOT NULL
),
c AS (SELECT symbol, interval_name, CAST(fold AS INTEGER) AS fold, count(*) AS n,
             count(*) FILTER (WHERE y = 0) AS n_down, count(*) FILTER (WHERE y = 1) AS n_up FROM tr GROUP BY ALL)
SELECT *, CASE WHEN n_down > 0 THEN n / (2 * n_down) END AS weight_down,
  CASE WHEN n_up > 0 THEN n / (2 * n_up) END AS weight_up,
  CASE WHEN n_up > 0 THEN n_down / n_up ELSE 1.0 END AS scale_pos_weight
FROM c
"""

_COMPLETE_MODEL_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})" for c in MODEL_FEATURES)
LATEST_COMPLETE_ROW_SQL = f"""
SELECT symbol, interval_name, ts, iso, close, window_return FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval_name ORDER BY ts DESC) AS rn
  FROM ({BAR_FEATURES_SQL}) WHERE {_COMPLETE_MODEL_SQL}
) WHERE rn = 1
"""

BASELINE_FORECAST_NEWEST_BAR_SQL = f"""
SELECT symbol, interval_name, 'Random Walk' AS model, ts,
  CASE WHEN window_return > 0 THEN 'TĂNG' ELSE 'GIẢM' END AS prediction,
  CASE WHEN window_return > 0 THEN 0.0 ELSE 1.0 END AS prob_down,
  CASE WHEN window_return > 0 THEN 1.0 ELSE 0.0 END AS prob_up,
  'Baseline hard prediction' AS note,
  to_timestamp(ts - 15 * st) AS input_from, to_timestamp(ts) AS input_to,
  to_timestamp(ts) AS forecast_from, to_timestamp(ts + 16 * st) AS forecast_to
FROM (SELECT *, CASE interval_name WHEN '15m' THEN 900 WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 END AS st
      FROM ({LATEST_COMPLETE_ROW_SQL}))
"""

SERIES_PROFILE_SQL = f"""
WITH raw AS (
  SELECT symbol, interval_name, count(*) AS deliveries, count(DISTINCT ts) AS bars,
    sum({' + '.join(f'(CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 1 ELSE 0 END)' if c != 'trades' else '(CASE WHEN trades IS NULL THEN 1 ELSE 0 END)' for c in list(PRICE_COLUMNS) + ['trades'])}) AS null_values
  FROM candles GROUP BY ALL
),
cl AS (SELECT symbol, interval_name, count(*) AS clean_bars, min(iso) AS first_iso, max(iso) AS last_iso
       FROM ({BAR_FEATURES_SQL}) GROUP BY ALL),
lb AS (SELECT symbol, interval_name, count(*) AS complete_rows, count(target_up_4h) AS labelled_rows
       FROM ({_LABELLED_FULL_SQL}) GROUP BY ALL)
SELECT raw.symbol, raw.interval_name, deliveries, bars, coalesce(clean_bars, 0) AS clean_bars, first_iso, last_iso,
  null_values, coalesce(complete_rows, 0) AS complete_rows, coalesce(labelled_rows, 0) AS labelled_rows
FROM raw LEFT JOIN cl USING (symbol, interval_name) LEFT JOIN lb USING (symbol, interval_name)
"""
