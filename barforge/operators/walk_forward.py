"""Forecasts of past bars as they would have been made live, and the search for the best settings.

Fitting and scoring are separate steps.  A fit takes the newest
``FIT_ROWS`` training rows of one series and fold, chosen by position before
any row is moved, so its task has a fixed size.  Fitted models are rows of a
table, and every bar is then scored by the model of its fold, in chunks of
bars that are spread over the cluster however long a series is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barforge.functions import interval_seconds
from barforge.operators import learners as LN
from barforge.operators import metrics as M
from barforge.operators.folds import LABELLED_COUNT, LABELLED_INDEX, cv_ready
from barforge.operators.models import FIT_ROWS, ModelSpec, boosted_spec, fit_all, forest_spec, logistic_spec
from barforge.operators.segments import test_fold, tested, with_roles
from barforge.operators.sequence import materialize, spread
from barforge.spec import BASELINE_MODEL, FOLD_GAP, LOGISTIC_MODEL, MODEL_FEATURES, N_FOLDS, SERIES_KEY

KEY = list(SERIES_KEY)
CHUNK_ROWS = 16_384


class Candidate(NamedTuple):
    """A classifier and the value tried for one of its settings, if any."""

    spec: ModelSpec
    setting: float | None = None


CANDIDATES = (
    *(Candidate(logistic_spec(C=c), c) for c in (0.1, 1.0, 10.0)),
    *(Candidate(forest_spec(depth=d), float(d)) for d in (3, 5, 7)),
    *(Candidate(boosted_spec(depth=d), float(d)) for d in (2, 3, 4)),
)


def training_sets(rows: DataFrame, limit: int = FIT_ROWS, k: int = N_FOLDS, gap: int = FOLD_GAP) -> DataFrame:
    """The newest ``limit`` training rows of every fold, one row for each ``fold`` a row trains."""
    i, n = F.col(LABELLED_INDEX), F.col(LABELLED_COUNT)

    def trains(fold):
        end = n - (F.lit(k) - fold + 1) * F.floor(n / (k + 1)) - gap
        return (i < end) & (i >= end - limit)

    folds = F.filter(F.sequence(F.lit(1), F.lit(k)), trains)
    return rows.where(cv_ready(n, k, gap)).withColumn("fold", F.explode(folds))


def feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[f].to_numpy().astype(float) for f in features])


def fit_folds(rows: DataFrame, candidates: Sequence[Candidate], features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``(series, fold, model, setting, body)``: every candidate fitted to every fold, all in one job.

    The candidates of a fold share its rows and the bins of its features.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        x, y = feature_matrix(table, features), table["label"].to_numpy()
        bins = LN.binned(x) if any(c.spec.name != LOGISTIC_MODEL for c in candidates) else None
        bodies = [LN.to_bytes(model) for model in fit_all(x, y, [c.spec for c in candidates], bins)]
        same = {c: pa.array([table[c][0].as_py()] * len(bodies), table.schema.field(c).type) for c in (*KEY, "fold")}
        models, settings = [c.spec.name for c in candidates], [c.setting for c in candidates]
        return pa.table(same | {"model": models, "setting": pa.array(settings, pa.float64()), "body": pa.array(bodies, pa.binary())})

    training = training_sets(rows).select(*KEY, F.col("fold").cast("int"), "ts", F.col("label").cast("int"), *features)
    schema = "symbol string, interval_name string, fold int, model string, setting double, body binary"
    return spread(training, *KEY, "fold").groupBy(*KEY, "fold").applyInArrow(run, schema)


def by_chunks(rows: DataFrame, models: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run(bars, models)`` to the rows of each fold, in chunks of ``CHUNK_ROWS`` bar lengths, with the models of their fold."""
    chunk = F.floor(F.col("ts") / (interval_seconds("interval_name") * CHUNK_ROWS))
    return by_groups(rows.withColumn("chunk", chunk), models, [*KEY, "fold", "chunk"], run, schema)


def by_groups(rows: DataFrame, models: DataFrame, group: Sequence[str], run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``run(bars, models)`` to every ``group`` of rows, which belongs to one fold, with the models of that fold."""
    fitted = [c for c in models.columns if c not in (*KEY, "fold")]
    # New column identities: Spark refuses to group two tables that share theirs.
    needed = models.join(rows.select(*group).distinct(), [*KEY, "fold"]).select(*(F.col(c).alias(c) for c in (*group, *fitted)))
    return rows.groupBy(*group).cogroup(needed.groupBy(*group)).applyInArrow(run, schema)


def score_folds(rows: DataFrame, models: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``rows (series, fold, ts, label, features)``, scored by every model of their fold."""
    rows = rows.select(*KEY, "fold", "ts", F.col("label").cast("int"), *features)

    def run(bars: pa.Table, fitted: pa.Table) -> pa.Table:
        x, parts = feature_matrix(bars, features), []
        for model in fitted.to_pylist():
            up = np.nan_to_num(LN.probability_up(LN.from_bytes(model["body"]), x))
            same = {"model": pa.array([model["model"]] * len(up), pa.string()), "setting": pa.array([model["setting"]] * len(up), pa.float64())}
            scores = {"prediction": pa.array((up > 0.5).astype(np.int32)), "prob_up": pa.array(up)}
            parts.append(pa.table({c: bars[c] for c in (*KEY, "fold", "ts", "label")} | same | scores))
        return pa.concat_tables(parts) if parts else empty

    schema = "symbol string, interval_name string, fold int, ts long, label int, model string, setting double, prediction int, prob_up double"
    names = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    empty = pa.schema([(c.split()[0], names[c.split()[1]]) for c in schema.split(", ")]).empty_table()
    return by_chunks(rows, models, run, schema)


def in_folds(bars: DataFrame, rows: DataFrame) -> DataFrame:
    """All bars from the first test row on, labelled or not, with the latest ``fold`` whose test set had begun."""
    starts = with_roles(rows).withColumn("fold", test_fold()).where("fold is not null").groupBy(*KEY, "fold").agg(F.min("ts").alias("start"))
    starts = starts.groupBy(*KEY).agg(F.collect_list(F.struct("start", "fold")).alias("starts"))
    begun = F.filter("starts", lambda s: s["start"] <= F.col("ts"))
    return bars.join(starts, KEY).withColumn("fold", F.array_max(F.transform(begun, lambda s: s["fold"]))).where("fold is not null").drop("starts")


PREDICTION_COLUMNS = [*KEY, "model", "ts", "fold", "label", "prediction", "prob_up"]


def predictions(bars: DataFrame, rows: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Class and probability of every bar from each model and the momentum rule, fitted on earlier rows only.

    ``bars`` are complete feature rows with ``target_up_4h``; ``rows`` are the
    labelled ones among them, of the series to evaluate.
    """
    placed = materialize(in_folds(bars.withColumn("label", F.col("target_up_4h").cast("int")), rows))
    fitted = materialize(fit_folds(rows, [Candidate(spec) for spec in specs]))
    up = F.when(F.col("window_return") > 0, 1).otherwise(0)
    rule = placed.withColumns({"model": F.lit(BASELINE_MODEL), "prediction": up, "prob_up": up.cast("double")})
    return score_folds(placed, fitted).select(*PREDICTION_COLUMNS).unionByName(rule.select(*PREDICTION_COLUMNS))


def backtest(predicted: DataFrame, labels: DataFrame) -> DataFrame:
    """Result of acting on every forecast with equal stakes, held until the label's horizon, before costs."""
    outcome = labels.where("valid_future_window and future_return_4h is not null").select(*KEY, "ts", "future_return_4h")
    move = F.col("future_return_4h")
    gain = F.when(F.col("prediction") == 1, move).otherwise(-move)
    return predicted.join(outcome, [*KEY, "ts"]).groupBy(*KEY, "model", "fold").agg(
        F.count("*").alias("trades"),
        F.count_if(F.col("prediction") == 1).alias("up_trades"),
        F.avg((gain > 0).cast("double")).alias("win_share"),
        F.avg(gain).alias("mean_return"),
        F.avg(move).alias("always_up_return"),
    )


TUNED_BY = ["macro_f1", "balanced_accuracy", "roc_auc"]


def tune(rows: DataFrame, candidates: Sequence[Candidate] = CANDIDATES) -> DataFrame:
    """Candidates ranked for each series by their mean metrics over the folds' test rows."""
    scored = materialize(score_folds(tested(rows), materialize(fit_folds(rows, candidates))))
    group = [*KEY, "model", "setting", "fold"]
    metrics = M.metrics_from_counts(M.confusion_counts(scored, group), group).drop("roc_auc")
    auc = M.roc_auc(scored.withColumn("score", F.col("prob_up")), group).select(*group, "roc_auc")
    means = metrics.join(auc, group, "left").groupBy(*KEY, "model", "setting").agg(*(F.avg(c).alias(c) for c in TUNED_BY))
    order = Window.partitionBy(*KEY).orderBy(*(F.desc_nulls_last(c) for c in TUNED_BY), "model", "setting")
    return means.withColumn("rank", F.row_number().over(order)).withColumn("chosen", F.col("rank") == 1)
