"""Classifiers for the direction label, one for each series and fold.

Spark groups the rows of a series and fold, and each group is fitted and
scored in its own task by the learners of ``learners``; all fits are one
job.  Fitted models are rows of a table.  A model over all series together
doesn't fit into a task and is fitted with MLlib.

* Logistic regression: standardized by the training rows, balanced class
  weights, L2 penalty of inverse strength ``C``.
* Random forest: 300 trees, depth 5, at least 30 rows per leaf, square-root
  feature sampling, balanced class weights.
* Gradient boosted trees (reported as "XGBoost"): logistic loss, 500 rounds,
  depth 3, learning rate 0.04, 0.85 row and feature sampling, L1 0.01,
  L2 1.0, child weight 3, positives weighted ``negatives / positives``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barforge.operators import learners as LN
from barforge.operators.folds import LABELLED_COUNT, LABELLED_INDEX
from barforge.operators.sequence import spread
from barforge.spec import (
    BOOSTED_MODEL,
    FOREST_MODEL,
    LOGISTIC_MODEL,
    MODEL_FEATURES,
    RANDOM_SEED,
    SERIES_KEY,
)

KEY = list(SERIES_KEY)


@dataclass(frozen=True)
class ModelSpec:
    """A classifier and its settings."""

    name: str
    params: dict = field(default_factory=dict)


def logistic_spec(C: float = 1.0, max_iter: int = 1000) -> ModelSpec:
    return ModelSpec(LOGISTIC_MODEL, {"C": C, "max_iter": max_iter})


def forest_spec(trees: int = 300, depth: int = 5, min_leaf: int = 30, seed: int = RANDOM_SEED) -> ModelSpec:
    return ModelSpec(FOREST_MODEL, {"trees": trees, "depth": depth, "min_leaf": min_leaf, "seed": seed})


def boosted_spec(rounds: int = 500, depth: int = 3, rate: float = 0.04, row_sample: float = 0.85,
                 col_sample: float = 0.85, seed: int = RANDOM_SEED) -> ModelSpec:
    return ModelSpec(BOOSTED_MODEL, {"rounds": rounds, "depth": depth, "rate": rate,
                                     "row_sample": row_sample, "col_sample": col_sample, "seed": seed})


def default_specs() -> list[ModelSpec]:
    return [logistic_spec(), forest_spec(), boosted_spec()]


def _weights(train: DataFrame, spec: ModelSpec) -> tuple[F.Column, float, int]:
    """Per-row weight column for the fit, the sum of weights and the row count."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    n_down, n_up = counts.get(0, 0), counts.get(1, 0)
    if spec.name == BOOSTED_MODEL:
        pos = n_down / n_up if n_up > 0 else 1.0
        w = F.when(F.col("label") == 1, F.lit(pos)).otherwise(F.lit(1.0))
        return w, n_down + pos * n_up, n
    w_down = n / (2.0 * n_down) if n_down else 0.0
    w_up = n / (2.0 * n_up) if n_up else 0.0
    return F.when(F.col("label") == 1, F.lit(w_up)).otherwise(F.lit(w_down)), float(n), n


def standardize_stage(train: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """A pipeline stage that centres and scales by the training rows' mean and population deviation.

    A zero deviation scales by 1.  Being a stage of the pipeline, the
    statistics are saved and reloaded with the model.
    """
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    stats = train.agg(*aggs).collect()[0]
    exprs = []
    for f in features:
        m, s = stats[f"m_{f}"], stats[f"s_{f}"]
        scale = 1.0 if not s else float(s)
        exprs.append(f"(CAST(`{f}` AS DOUBLE) - ({float(m)!r})) / ({scale!r}) AS `_z_{f}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


ROWS_PER_TASK = 200_000


def fit(train: DataFrame, spec: ModelSpec, features: Sequence[str] = MODEL_FEATURES,
        rows_per_task: int = ROWS_PER_TASK) -> PipelineModel:
    """Fit one model on ``train`` (columns: the features and integer ``label``).

    The training rows are spread over ``ceil(rows / rows_per_task)``
    partitions and kept for the fit: iterative learners run one job per
    iteration, and a task per ``rows_per_task`` rows keeps each job as wide
    as the data needs and no wider.
    """
    features = list(features)
    train = train.select(*features, "label")
    weight, total, n = _weights(train, spec)
    parts = max(1, -(-n // rows_per_task))
    train = (train.withColumn("_w", weight).withColumn("_label", F.col("label").cast("double"))
             .repartition(parts).persist(StorageLevel.MEMORY_AND_DISK))
    stages = []
    inputs = features
    if spec.name == LOGISTIC_MODEL:
        stages.append(standardize_stage(train, features))
        inputs = [f"_z_{f}" for f in features]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="error"))
    p = spec.params
    if spec.name == LOGISTIC_MODEL:
        est = LogisticRegression(featuresCol="_features", labelCol="_label", weightCol="_w",
                                 predictionCol="_pred", maxIter=p["max_iter"],
                                 regParam=1.0 / (p["C"] * total), elasticNetParam=0.0,
                                 standardization=False, fitIntercept=True)
    elif spec.name == FOREST_MODEL:
        est = RandomForestClassifier(featuresCol="_features", labelCol="_label", weightCol="_w",
                                     predictionCol="_pred", numTrees=p["trees"], maxDepth=p["depth"],
                                     minInstancesPerNode=p["min_leaf"], featureSubsetStrategy="sqrt",
                                     seed=p["seed"])
    elif spec.name == BOOSTED_MODEL:
        est = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_w", predictionCol="_pred",
                            maxIter=p["rounds"], maxDepth=p["depth"], stepSize=p["rate"],
                            subsamplingRate=p["row_sample"], featureSubsetStrategy=str(p["col_sample"]),
                            maxBins=256, seed=p["seed"], lossType="logistic")
    else:
        raise ValueError(f"unknown model {spec.name}")
    stages.append(est)
    try:
        return Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``prediction`` (int), ``prob_up`` and ``prob_down`` from a fitted pipeline."""
    scored = model.transform(df)
    p = vector_to_array(F.col("probability"))
    helper = [c for c in scored.columns if c.startswith("_z_")]
    return (
        scored.withColumn("prob_up", p[1]).withColumn("prob_down", p[0])
        .withColumn("prediction", F.col("_pred").cast("int"))
        .drop("_features", "rawPrediction", "probability", "_pred", *helper)
    )


def run_parallel(tasks, workers: int = 4):
    """Run independent fitting tasks concurrently (each submits its own Spark jobs)."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


# Newest labelled rows that one fit uses at most; scored rows are never limited.
FIT_ROWS = 250_000


def fit_rows(x: np.ndarray, y: np.ndarray, spec: ModelSpec, bins: LN.Bins | None = None) -> LN.Model:
    """Fit one model to rows in time order.  A single class is remembered as such.

    ``bins`` are those of the same rows, for trees to share; they need at most ``FIT_ROWS`` rows.
    """
    x, y = x[-FIT_ROWS:], y[-FIT_ROWS:]
    if len(np.unique(y)) < 2:
        return {"only": np.array([int(y.max(initial=0))])}
    fitter = {LOGISTIC_MODEL: LN.fit_logistic, FOREST_MODEL: LN.fit_forest, BOOSTED_MODEL: LN.fit_boosted}[spec.name]
    shared = {} if spec.name == LOGISTIC_MODEL else {"shared": bins}
    return fitter(x, y, **spec.params, **shared)


def fit_all(x: np.ndarray, y: np.ndarray, specs: Sequence[ModelSpec], bins: LN.Bins | None = None) -> list[LN.Model]:
    """``fit_rows`` for each of ``specs``.  Forests that differ in nothing but their depth limit are cut from the deepest."""

    def others(spec: ModelSpec) -> tuple:
        return tuple(sorted((k, v) for k, v in spec.params.items() if k != "depth"))

    forests = sorted((s for s in specs if s.name == FOREST_MODEL), key=lambda s: s.params["depth"])
    grown = {same: fit_rows(x, y, deepest, bins) for same, deepest in {others(s): s for s in forests}.items()}

    def model(spec: ModelSpec) -> LN.Model:
        if spec.name != FOREST_MODEL:
            return fit_rows(x, y, spec, bins)
        forest = grown[others(spec)]
        return forest if "only" in forest else LN.cut_forest(forest, spec.params["depth"])

    return [model(spec) for spec in specs]


def _matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[f].to_numpy().astype(float) for f in features])


def _predicted(model: LN.Model, x: np.ndarray) -> dict[str, pa.Array]:
    """Class and probabilities; a class that the model never saw has no probability."""
    up = LN.probability_up(model, x)
    only = model["only"][0] if "only" in model else None
    down = np.ones(len(up)) if only == 0 else 1 - up
    return {
        "prediction": pa.array((np.nan_to_num(up) >= 0.5).astype(np.int32)),
        "prob_up": pa.array(up, mask=np.full(len(up), only == 0)),
        "prob_down": pa.array(down, mask=np.full(len(up), only == 1)),
    }


SCORES = "prediction int, prob_up double, prob_down double"


def fit_series(rows: DataFrame, chosen: DataFrame, specs: Sequence[ModelSpec], features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One fitted model, as a row with its ``body``, for each ``(series, model)`` of ``chosen``.

    It learns from the newest ``FIT_ROWS`` of the series' labelled rows, chosen by position before they are grouped,
    and lists the ``features`` it needs, in order.
    """
    features, by_name = list(features), {spec.name: spec for spec in specs}

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("ts")
        model = fit_rows(_matrix(table, features), table["label"].to_numpy(), by_name[table["model"][0].as_py()])
        made = {"features": pa.array([features]), "body": pa.array([LN.to_bytes(model)], pa.binary())}
        return pa.table({c: table[c][:1] for c in [*KEY, "model"]} | made)

    newest = rows.where(F.col(LABELLED_INDEX) >= F.col(LABELLED_COUNT) - FIT_ROWS)
    picked = newest.select(*KEY, "ts", F.col("label").cast("int"), *features).join(chosen.select(*KEY, "model"), KEY)
    return spread(picked, *KEY, "model").groupBy(*KEY, "model").applyInArrow(run, "symbol string, interval_name string, model string, features array<string>, body binary")


def score_series(rows: DataFrame, models: DataFrame) -> DataFrame:
    """``rows``, few for each series, scored by every model of their series.

    The model's own list selects the features; one that ``rows`` lacks is an error.
    """
    joined = rows.join(models.select(*KEY, "model", "features", "body"), KEY)
    keep = [c for c in joined.columns if c not in ("features", "body")]

    rows_have = rows.columns

    def run(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                features = row["features"][0].as_py()
                if missing := set(features) - set(rows_have):
                    raise ValueError(f"the model needs features that the rows lack: {sorted(missing)}")
                made = _predicted(LN.from_bytes(row["body"][0].as_py()), _matrix(row, features))
                yield pa.RecordBatch.from_arrays([*(row[c].combine_chunks() for c in keep), *made.values()], names=[*keep, *made])

    schema = StructType([*joined.select(*keep).schema.fields, *StructType.fromDDL(SCORES).fields])
    return joined.mapInArrow(run, schema)
