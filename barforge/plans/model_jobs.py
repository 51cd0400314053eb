"""Runnable model queries: walk-forward CV of the classifiers, leaderboard, refits, bundles, forecasts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.functions.columns import interval_seconds
from barforge.operators import folds as FD
from barforge.operators import forecast as FC
from barforge.operators import metrics as M
from barforge.operators import models as MD
from barforge.operators import move_size as MV
from barforge.operators import newton as NT
from barforge.operators import permutation as PM
from barforge.operators import segments as SG
from barforge.operators import training as TR
from barforge.operators import walk_forward as WF
from barforge.operators.sequence import materialize
from barforge.plans import label_jobs as LJ
from barforge.plans.bar_jobs import clean_bars
from barforge.plans.tables import scratch_folder
from barforge.sources import snapshots
from barforge.spec import (
    BASELINE_MODEL,
    CLASSIFIERS,
    DEAD_ZONE,
    DOWN_TEXT,
    EXTENT_COLUMNS,
    FOLD_GAP,
    HORIZON_BARS,
    LOGISTIC_MODEL,
    METRIC_COLUMNS,
    MODEL_FEATURES,
    MODEL_NOTE,
    N_FOLDS,
    SERIES_KEY,
    UP_TEXT,
    WINDOW_BARS,
)

KEY = list(SERIES_KEY)
DETAIL_COLUMNS = KEY + ["model", "fold"] + list(EXTENT_COLUMNS) + list(METRIC_COLUMNS)


def ready_series(labels: DataFrame, flag: str = "cv_ready") -> DataFrame:
    """Keys of the series that pass the trainability check, or only its first part, ``trainable``."""
    return LJ.trainability(labels).where(flag).select(*KEY)


def model_fold_metrics(extents: DataFrame, pred: DataFrame) -> DataFrame:
    """The ten metrics per (series, model, fold), AUC from ``prob_up``; all models are counted together."""
    group = [*KEY, "model", "fold"]
    auc = M.roc_auc(pred.withColumn("score", F.col("prob_up")), group).select(*group, "roc_auc")
    metrics = M.metrics_from_counts(M.confusion_counts(pred, group), group).drop("roc_auc").join(auc, group, "left")
    return metrics.join(extents, [*KEY, "fold"]).select(*DETAIL_COLUMNS)


def classifier_cv(spark: SparkSession, folder: str, spec: MD.ModelSpec) -> DataFrame:
    return walk_forward(LJ.training_rows(spark, folder), [spec])[0].where(F.col("model") == spec.name)


def logistic_regression_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward evaluation of the weighted, standardized L2 logistic regression, fitted on all training rows."""
    detail, _ = walk_forward(LJ.training_rows(spark, folder), [MD.logistic_spec()], NT.fit_logistic_folds)
    return detail.where(F.col("model") == LOGISTIC_MODEL)


def random_forest_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward evaluation of the 300-tree, depth-5 balanced random forest."""
    return classifier_cv(spark, folder, MD.forest_spec())


def boosted_trees_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Walk-forward evaluation of 500-round, depth-3 gradient boosted trees."""
    return classifier_cv(spark, folder, MD.boosted_spec())


def walk_forward(rows: DataFrame, specs: list[MD.ModelSpec] | None = None,
                 fit: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Metrics of the baseline and every classifier on every fold, and the classifiers' predictions.

    ``fit`` makes the models of all folds; by default each is fitted in one task.
    """
    specs = specs or MD.default_specs()
    fit = fit or (lambda rows: WF.fit_folds(rows, [WF.Candidate(spec) for spec in specs]))
    rows = materialize(rows.join(ready_series(rows), on=KEY, how="left_semi"))
    extents = materialize(SG.fold_extents(rows))
    fitted = materialize(fit(rows))
    predictions = materialize(WF.score_folds(SG.tested(rows), fitted).drop("setting"))
    detail = LJ.fold_metrics(LJ.baseline_counts(rows), extents, BASELINE_MODEL)
    return materialize(detail.unionByName(model_fold_metrics(extents, predictions))), predictions


def walk_forward_cv(spark: SparkSession, folder: str) -> DataFrame:
    """CV detail: the momentum baseline and three classifiers, 20 rows per cv-ready series.

    Detail and summary are also written as CSV, one folder per series.
    """
    detail, _ = walk_forward(LJ.training_rows(spark, folder))
    write_reports(detail, LJ.cv_summary(detail), None, scratch_folder(spark, "walk-forward"))
    return detail


def leaderboard(detail: DataFrame) -> DataFrame:
    """Mean fold metrics per (series, model), ranked; best overall and best classifier flagged."""
    summary = LJ.cv_summary(detail)
    order = [F.col("macro_f1").desc_nulls_last(), F.col("balanced_accuracy").desc_nulls_last(),
             F.col("roc_auc").desc_nulls_last(), F.col("model").asc()]
    w = Window.partitionBy(*KEY).orderBy(*order)
    ranked = summary.withColumn("rank", F.row_number().over(w).cast("int"))
    is_clf = F.col("model") != BASELINE_MODEL
    clf_rank = F.row_number().over(Window.partitionBy(*KEY, is_clf).orderBy(*order))
    ranked = ranked.withColumn("best_classifier", is_clf & (clf_rank == 1))
    return ranked.select(*KEY, "model", "rank", (F.col("rank") == 1).alias("best_overall"), "best_classifier",
                         *METRIC_COLUMNS)


def _bars_and_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The feature rows of all bars, and the labelled ones among them."""
    feats, labels = TR.features_and_labels(clean_bars(spark, folder))
    return feats, TR.with_features(TR.numbered_labels(labels), feats)


def _ready_bars(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Complete bars with labels, and the labelled ones among them, of the series that can be cross-validated."""
    feats, labels = TR.features_and_labels(clean_bars(spark, folder))
    labels = labels.join(materialize(ready_series(labels)), KEY, "left_semi")
    return TR.with_features(labels, feats), materialize(TR.with_features(TR.numbered_labels(labels), feats))


def walk_forward_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every past bar as each model would have forecast it live, stored as a table."""
    bars, rows = _ready_bars(spark, folder)
    return _stored_predictions(spark, WF.predictions(bars, rows, MD.default_specs()))


def _stored_predictions(spark: SparkSession, predicted: DataFrame) -> DataFrame:
    path = f"{scratch_folder(spark, 'predictions')}/predictions"
    snapshots.commit(predicted.repartition(*KEY, "fold"), path, KEY)
    return snapshots.read(spark, path)


def backtest_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """What acting on every walk-forward forecast would have earned, for each series, model and fold."""
    bars, rows = _ready_bars(spark, folder)
    return WF.backtest(_stored_predictions(spark, WF.predictions(bars, rows, MD.default_specs())), bars)


def tune_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """The classifiers' settings ranked for each series by walk-forward validation."""
    return WF.tune(_ready_bars(spark, folder)[1])


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking quality that each model loses on unseen bars when one feature's values are shuffled."""
    rows = _ready_bars(spark, folder)[1]
    fitted = materialize(WF.fit_folds(rows, [WF.Candidate(spec) for spec in MD.default_specs()]))
    return PM.importance(rows, fitted)


def forecast_move_size(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of forecasts of the next move's size, for each fold, against a naive rule.

    A forecast for each series' newest complete bar is stored as a table.
    """
    judged, newest = MV.forecast_moves(TR.labelled_features(clean_bars(spark, folder)))
    snapshots.commit(newest, f"{scratch_folder(spark, 'move-size')}/forecasts", KEY)
    return judged


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked per series by mean fold macro F1, balanced accuracy, then ROC AUC."""
    return leaderboard(walk_forward_cv(spark, folder))


def best_classifier_reports(board: DataFrame, predictions: DataFrame) -> DataFrame:
    """Last-fold classification report of each series' best classifier."""
    best = board.where("best_classifier").select(*KEY, "model")
    chosen = predictions.where(F.col("fold") == N_FOLDS).join(best, on=KEY + ["model"], how="left_semi")
    rep = M.classification_report(M.confusion_counts(chosen, KEY + ["model"]), KEY + ["model"])
    return rep.select(*KEY, "model", "row_label", "precision", "recall", "f1_score", "support")


def best_model_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classification report of each series' best classifier on its last fold."""
    detail, predictions = walk_forward(LJ.training_rows(spark, folder))
    return best_classifier_reports(leaderboard(detail), predictions)


# Final fits, bundles and forecasts -------------------------------------------------

def model_forecasts(models: DataFrame, latest: DataFrame) -> DataFrame:
    """Forecast rows of fitted models for the newest complete bars of their series."""
    scored = MD.score_series(latest.select(*KEY, "ts", *MODEL_FEATURES), models)
    rows = scored.select(
        *KEY, "model", "ts", FC.direction_text(F.col("prediction")).alias("prediction"),
        "prob_down", "prob_up", F.lit(MODEL_NOTE).alias("note"),
    )
    return FC.with_windows(rows).select(*FC.FORECAST_COLUMNS)


def final_models(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Every classifier fitted on all labelled rows of each trainable series."""
    every = ready_series(labels, "trainable").withColumn("model", F.explode(F.array(*[F.lit(c) for c in CLASSIFIERS])))
    return materialize(MD.fit_series(rows, every, MD.default_specs()))


def forecasts(features: DataFrame, models: DataFrame) -> DataFrame:
    """Baseline and every one of the ``final_models``' forecasts for the newest complete bar of their series."""
    latest = materialize(_latest(features).join(models, on=KEY, how="left_semi"))
    base = FC.baseline_forecast(latest).select(*FC.FORECAST_COLUMNS)
    return materialize(base.unionByName(model_forecasts(models, latest)))


def forecast_newest_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Fit every classifier on all labelled rows per series and forecast its newest complete bar."""
    feats, rows = _bars_and_rows(spark, folder)
    out = forecasts(feats, final_models(rows, rows))
    write_reports(None, None, out, scratch_folder(spark, "forecasts"))
    return out


def save_bundles(rows: DataFrame, board: DataFrame, path: str, fitted: DataFrame | None = None) -> DataFrame:
    """Refit each series' best classifier on all its labelled rows and save it with what scoring needs.

    If the ``final_models`` are ``fitted`` already, the best ones are taken from them.

    A bundle is a row: the model, its ordered features, and the window,
    horizon and dead zone that its labels were made with.
    """
    best = board.where("best_classifier").select(*KEY, "model")
    settings = {"window_size": WINDOW_BARS, "horizon": HORIZON_BARS, "threshold": DEAD_ZONE,
                "label_map": json.dumps({0: DOWN_TEXT, 1: UP_TEXT}, ensure_ascii=False),
                "cv_n_splits": N_FOLDS, "cv_gap": FOLD_GAP}
    bundles = fitted.join(best, [*KEY, "model"], "left_semi") if fitted is not None else MD.fit_series(rows, best, MD.default_specs())
    bundles.withColumns({k: F.lit(v) for k, v in settings.items()}).write.parquet(path)
    return load_bundles(rows.sparkSession, path)


def load_bundles(spark: SparkSession, path: str) -> DataFrame:
    """The bundles saved by ``save_bundles``, one row per series."""
    return spark.read.parquet(path)


def fit_best_models(rows: DataFrame) -> tuple[DataFrame, str]:
    """Saved bundles of every cv-ready series among the labelled ``rows``, and their path."""
    path = os.path.join(scratch_folder(rows.sparkSession, "bundles"), "models")
    return save_bundles(rows, leaderboard(walk_forward(rows)[0]), path), path


def fit_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' best classifier refitted on all its labelled rows and saved as a bundle."""
    bundles, path = fit_best_models(LJ.training_rows(spark, folder))
    return bundles.select(*KEY, "model", F.lit(path).alias("bundle_path"), F.size("features").alias("n_features"))


def _latest(feats: DataFrame) -> DataFrame:
    return FC.latest_complete_rows(feats, keep=["iso"] + list(MODEL_FEATURES))


def score_latest_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-score each series' newest complete bar with its saved best-model bundle."""
    feats, rows = _bars_and_rows(spark, folder)
    return model_forecasts(fit_best_models(rows)[0], _latest(feats))


def save_model_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload each series' bundle; report its settings and whether scores survive the round trip."""
    feats, rows = _bars_and_rows(spark, folder)
    bundles, _ = fit_best_models(rows)
    latest = materialize(_latest(feats))
    fresh = MD.score_series(latest, MD.fit_series(rows, bundles, MD.default_specs()))
    again = MD.score_series(latest, bundles).select(*KEY, F.col("prob_up").alias("_up"), F.col("prediction").alias("_class"))
    same = fresh.join(again, on=KEY).select(
        *KEY, (F.col("prob_up").eqNullSafe(F.col("_up")) & (F.col("prediction") == F.col("_class"))).alias("same_scores"))
    in_order = F.col("features") == F.lit(list(MODEL_FEATURES))
    return bundles.join(same, on=KEY, how="left").select(
        *KEY, "model", F.size("features").alias("n_features"), in_order.alias("features_in_order"), "window_size",
        "horizon", "threshold", "label_map", "cv_n_splits", "cv_gap", "same_scores")


# The training job end to end ------------------------------------------------------

def store_training_rows(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete, labelled rows of a feature store: (all complete rows with labels, labelled rows)."""
    from barforge.functions import all_finite
    from barforge.operators.labels import COMPLETE_INDEX, with_direction_labels
    from barforge.operators.sequence import with_row_index
    from barforge.sources import feature_store as FS
    from barforge.spec import FEATURE_COLUMNS

    rows = FS.as_contract(FS.scan(store, ordered=False))
    complete = materialize(rows.where(all_finite(FEATURE_COLUMNS)).select(*KEY, "ts", *FEATURE_COLUMNS))
    numbered = with_row_index(complete.select(*KEY, "ts", "iso", "close"), index=COMPLETE_INDEX)
    labels = materialize(with_direction_labels(numbered))

    def with_all(found: DataFrame) -> DataFrame:
        return complete.join(found.drop("iso", "close"), [*KEY, "ts"])

    return with_all(labels), materialize(with_all(TR.numbered_labels(labels)))


def write_reports(detail: DataFrame | None, summary: DataFrame | None, forecast: DataFrame | None, root: str) -> None:
    """CV detail, CV summary and forecast as headed CSV files, one folder per series."""
    for name, df in (("cv_detail", detail), ("cv_summary", summary), ("forecast", forecast)):
        if df is None:
            continue
        df.repartition(*KEY).write.mode("overwrite").partitionBy(*KEY).option("header", True) \
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(os.path.join(root, name))


def train_and_evaluate(spark: SparkSession, store: DataFrame, root: str) -> DataFrame:
    """Label the store's complete rows, cross-validate, refit and save the best, report and forecast.

    Returns the CV detail rows; writes detail, summary, the last-fold
    classification report, the bundles and the forecast under ``root``.
    Series that fail the trainability check are listed in
    ``root/skipped`` and not trained.
    """
    labelled, rows = store_training_rows(store)
    detail, predictions = walk_forward(rows)
    board = leaderboard(detail)
    LJ.trainability(labelled).where(~F.col("cv_ready")).write.mode("overwrite").json(os.path.join(root, "skipped"))
    best_classifier_reports(board, predictions).write.mode("overwrite").json(os.path.join(root, "classification_report"))
    models = final_models(rows, labelled)
    save_bundles(rows, board, os.path.join(root, "bundles"), models)
    write_reports(detail, LJ.cv_summary(detail), forecasts(labelled, models), root)
    return detail


def train_and_evaluate_models(spark: SparkSession, folder: str) -> DataFrame:
    """The training job on the store left by the feature job: CV detail of every model."""
    from barforge.plans.store_jobs import refresh_feature_store

    store = refresh_feature_store(spark, folder)
    return train_and_evaluate(spark, store, scratch_folder(spark, "training"))


def export_cv_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write CV detail, summary and forecasts as headed CSV per series; list what was written."""
    root = scratch_folder(spark, "cv-reports")
    feats, rows = _bars_and_rows(spark, folder)
    detail, _ = walk_forward(rows)
    write_reports(detail, LJ.cv_summary(detail), forecasts(feats, final_models(rows, rows)), root)
    parts = []
    for name in ("cv_detail", "cv_summary", "forecast"):
        back = spark.read.option("header", True).csv(os.path.join(root, name))
        parts.append(back.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), *KEY, F.col("rows").cast("bigint"),
            F.lit(os.path.join(root, name)).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# One model pooled over many series ------------------------------------------------

def pooled_folds(rows: DataFrame, k: int = N_FOLDS, gap: int = FOLD_GAP, block_rows: int = 2048) -> DataFrame:
    """Walk-forward folds cut on the shared time axis of all series.

    Distinct labelled timestamps are numbered densely (bucketed by time, a
    running sum over the bucket counts); folds and the gap count
    timestamps, and every row takes the role of its timestamp, so no
    series' later rows reach another series' training set.
    """
    from barforge.operators.sequence import with_row_index

    stamps = rows.select("ts").distinct().withColumn("_all", F.lit(1))
    idx = with_row_index(stamps, key=["_all"], order="ts", bucket=F.floor(F.col("ts") / (900 * block_rows)),
                         index="_ti", total="_tn")
    folded = FD.assign_folds(idx, k, gap, index="_ti", count="_tn").select("ts", "fold", "role")
    out = rows.join(folded, on="ts", how="inner")
    # A label looks HORIZON_BARS ahead; for long bars that is further than the gap.
    start = folded.where(F.col("role") == "test").groupBy("fold").agg(F.min("ts").alias("_start"))
    known = F.col("ts") + HORIZON_BARS * interval_seconds("interval_name")
    return out.join(start, on="fold").where((F.col("role") == "test") | (known < F.col("_start"))).drop("_start")


def pooled_series_cv(rows: DataFrame, spec: MD.ModelSpec, workers: int = 5) -> DataFrame:
    """One model per fold trained on all series together, scored per fold and per series."""
    folded = materialize(pooled_folds(rows))
    folds = sorted(r.fold for r in folded.select("fold").distinct().collect())

    def task(f):
        def run():
            part = folded.where(F.col("fold") == f)
            model = MD.fit(part.where(F.col("role") == "train"), spec)
            return MD.score(model, part.where(F.col("role") == "test")).select(
                *KEY, "fold", "ts", "label", "prediction", "prob_up")
        return run

    preds = MD.run_parallel([task(f) for f in folds], workers)
    pred = preds[0]
    for p in preds[1:]:
        pred = pred.unionByName(p)
    pred = materialize(pred.withColumn("scope", F.lit("pooled")))
    pooled = pred.withColumn("symbol", F.lit("*")).withColumn("interval_name", F.lit("*"))
    both = pooled.unionByName(pred)
    counts = M.confusion_counts(both, KEY + ["fold"])
    auc = M.roc_auc(both.withColumn("score", F.col("prob_up")), KEY + ["fold"])
    extents = FD.fold_extents(folded.withColumn("iso", F.timestamp_seconds("ts"))
                              .withColumn("symbol", F.lit("*")).withColumn("interval_name", F.lit("*")))
    metrics = M.metrics_from_counts(counts, KEY + ["fold"]).drop("roc_auc").join(
        auc.select(*KEY, "fold", "roc_auc"), on=KEY + ["fold"], how="left")
    ext = extents.drop(*KEY)
    return metrics.join(ext, on="fold", how="left").select(
        *KEY, F.lit(spec.name).alias("model"), "fold", *EXTENT_COLUMNS, *METRIC_COLUMNS)


def pooled_series_model_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression pooled over all series, folds on shared timestamps; pooled and per-series scores."""
    return pooled_series_cv(LJ.training_rows(spark, folder), MD.logistic_spec())
