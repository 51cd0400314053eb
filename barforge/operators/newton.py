"""Logistic regression for series of any length: Newton steps from sums that Spark gathers.

One pass over the rows gives loss, slope and curvature of every series and
fold at once.  Every task is told the current coefficients, a few numbers for
each fold, and returns one small sum for each fold that its rows train.  So no
series has to fit into a task, rows are laid out once and never moved again,
and they are not copied into the training sets that they belong to.  A few
passes suffice, and folds that have converged drop out of the later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barforge.operators import learners as LN
from barforge.operators.segments import ROLES, fold_moments, with_roles
from barforge.operators.sequence import materialize
from barforge.operators.training import class_weights
from barforge.operators.walk_forward import CHUNK_ROWS, feature_matrix
from barforge.spec import LOGISTIC_MODEL, MODEL_FEATURES, SERIES_KEY

KEY = list(SERIES_KEY)
FOLD = [*KEY, "fold"]
# Chunks of up to ``CHUNK_ROWS`` rows that a task adds up before it returns totals, which bounds what it holds.
ADDED = 256
# A fold has converged when a step lowers its loss by less than this share.
TOLERANCE = 1e-10

_KEY = "symbol string, interval_name string, fold int"
_STATE = (f"{_KEY}, center array<double>, scale array<double>, down double, up double, only int, "
          "beta array<double>, step array<double>, loss double, done boolean")
_numbers = pa.list_(pa.float64())
_FOLDS = [("symbol", pa.string()), ("interval_name", pa.string()), ("fold", pa.int32())]
_PARTS = pa.schema([*_FOLDS, ("sums", _numbers)])
_STATES = pa.schema([
    *_FOLDS, ("center", _numbers), ("scale", _numbers), ("down", pa.float64()), ("up", pa.float64()), ("only", pa.int32()),
    ("beta", _numbers), ("step", _numbers), ("loss", pa.float64()), ("done", pa.bool_()),
])


def _start(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Each fold's scaling and class weights, with all coefficients at 0.  A fold with one class is done."""
    scale = F.when(F.col("train_std") == 0, 1.0).otherwise(F.col("train_std"))
    pairs = F.map_from_entries(F.collect_list(F.struct("feature", F.struct(F.col("train_mean").alias("mean"), scale.alias("scale")))))
    scaling = fold_moments(with_roles(rows), features).groupBy(*FOLD).agg(pairs.alias("of"))
    names, zeros = F.lit(list(features)), F.lit([0.0] * (len(features) + 1))
    only = F.when(F.col("n_up") == 0, 0).when(F.col("n_down") == 0, 1)
    return scaling.join(class_weights(rows), FOLD).select(
        *KEY, F.col("fold").cast("int"), F.transform(names, lambda f: F.col("of")[f]["mean"]).alias("center"),
        F.transform(names, lambda f: F.col("of")[f]["scale"]).alias("scale"), F.col("weight_down").alias("down"), F.col("weight_up").alias("up"),
        only.alias("only"), zeros.alias("beta"), zeros.alias("step"), F.lit(float("inf")).alias("loss"), only.isNotNull().alias("done"))


def _sums(states: list[dict], C: float, features: Sequence[str]):
    """Loss, slope and curvature of a task's training rows for every fold, where the next step would lead."""
    folds: dict[tuple, list[dict]] = {}
    for s in states:
        folds.setdefault((s["symbol"], s["interval_name"]), []).append(s)

    def add(bars: pa.Table, s: dict) -> np.ndarray:
        mine = pc.equal(pc.utf8_slice_codeunits(bars[ROLES], s["fold"] - 1, s["fold"]), "r")
        bars = bars.filter(mine)
        t = bars["label"].to_numpy()
        a = np.hstack([(feature_matrix(bars, features) - s["center"]) / s["scale"], np.ones((len(t), 1))])
        margin, w = a @ np.subtract(s["beta"], s["step"]), C * np.where(t == 1, s["up"], s["down"])
        p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        curve = (a * (w * p * (1 - p))[:, None]).T @ a
        return np.r_[w @ (np.logaddexp(0, margin) - t * margin), a.T @ (w * (p - t)), curve.ravel()]

    size, most = CHUNK_ROWS, ADDED

    def packed(totals: dict[tuple, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(FOLD, key)) | {"sums": sums} for key, sums in totals.items()], _PARTS)

    def run(batches):
        totals, added = {}, 0
        for chunk in (batch.slice(k, size) for batch in batches for k in range(0, batch.num_rows, size)):
            table = pa.Table.from_batches([chunk])
            for series in table.group_by(KEY).aggregate([]).to_pylist():
                key = (series["symbol"], series["interval_name"])
                bars = table.filter(pc.and_(pc.equal(table["symbol"], key[0]), pc.equal(table["interval_name"], key[1])))
                for s in folds.get(key, []):
                    totals[*key, s["fold"]] = totals.get((*key, s["fold"]), 0) + add(bars, s)
            added += 1
            if added % most == 0:
                yield packed(totals)
                totals = {}
        yield packed(totals)

    return run


def _total(sums: pa.ChunkedArray) -> np.ndarray:
    return sum(np.array(x.values) for x in sums)


def _advance(found: pa.Table, state: pa.Table) -> pa.Table:
    """Take the step if it lowers the loss, and plan the next one; halve it otherwise."""
    [s] = state.to_pylist()
    total, beta = _total(found["sums"]), np.subtract(s["beta"], s["step"])
    width = len(beta)
    ridge = np.r_[np.ones(width - 1), 0]
    loss = total[0] + ridge @ beta**2 / 2
    gain = s["loss"] - loss
    s["done"] = bool(abs(gain) < TOLERANCE * max(1, abs(loss)))
    if gain >= 0:
        curve = total[1 + width :].reshape(width, width) + np.diag(ridge + 1e-10)
        s |= {"beta": beta, "loss": loss, "step": np.linalg.solve(curve, total[1 : 1 + width] + ridge * beta)}
    else:
        s["step"] = np.array(s["step"]) / 2
    return pa.Table.from_pylist([s], _STATES)


def _bodies(batches):
    for batch in batches:
        made = []
        for s in batch.to_pylist():
            if s["only"] is not None:
                made.append(LN.to_bytes({"only": np.array([s["only"]])}))
                continue
            slope = np.array(s["beta"][:-1]) / s["scale"]
            made.append(LN.to_bytes({"slope": slope, "level": np.array([s["beta"][-1] - slope @ s["center"]])}))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in FOLD), pa.array(made, pa.binary())], names=[*FOLD, "body"])


def fit_logistic_folds(rows: DataFrame, features: Sequence[str] = MODEL_FEATURES, C: float = 1.0, passes: int = 100) -> DataFrame:
    """``(series, fold, model, setting, body)``: balanced L2 logistic regression on all training rows of every fold.

    ``rows`` are numbered labelled rows.  Without convergence in ``passes``
    passes, a fold keeps the best coefficients found.
    """
    placed = with_roles(rows).where(F.col(ROLES).contains("r")).select(*KEY, "ts", ROLES, F.col("label").cast("int"), *features)
    # Neighbours stay together, so that a task has rows of few series.
    placed = materialize(placed.repartitionByRange(*KEY, "ts").sortWithinPartitions(*KEY, "ts"))
    state = materialize(_start(rows, features))
    finished = [state.where("done")]
    for _ in range(passes):
        state = state.where("not done")
        states = [s.asDict() for s in state.collect()]
        if not states:
            break
        parts = placed.drop("ts").mapInArrow(_sums(states, C, features), f"{_KEY}, sums array<double>")
        state = materialize(parts.groupBy(*FOLD).cogroup(state.groupBy(*FOLD)).applyInArrow(_advance, _STATE))
        finished.append(state.where("done"))
    else:
        finished.append(state.where("not done"))
    every = finished[0]
    for more in finished[1:]:
        every = every.unionByName(more)
    fitted = every.mapInArrow(_bodies, f"{_KEY}, body binary")
    return fitted.select(*FOLD, F.lit(LOGISTIC_MODEL).alias("model"), F.lit(None).cast("double").alias("setting"), "body")
