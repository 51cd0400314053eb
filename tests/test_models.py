"""Classifier checks: logistic regression against a direct solution, planted signals, bundle round trips.

Tree models use few trees or rounds here to keep the tests short; the
registered jobs use the full settings.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from barforge.operators import learners as LN
from barforge.operators import models as MD
from barforge.operators import newton as NT
from barforge.operators import segments as SG
from barforge.operators import walk_forward as WF
from barforge.operators.sequence import materialize
from barforge.plans import model_jobs as MJ
from barforge.spec import MODEL_FEATURES


def _frame(spark, n=400, seed=3, signal=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    logit = 1.5 * x[:, 0] - 1.0 * x[:, 1] + 0.2 if signal else np.zeros(n)
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "f1 double, f2 double, f3 double, label int"), x, y


def _newton(x, y, C=1.0):
    """Weighted L2 logistic regression, balanced weights, penalty 0.5 |w|^2, on standardized x."""
    z = (x - x.mean(0)) / np.where(x.std(0) == 0, 1, x.std(0))
    n = len(y)
    sw = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    a = np.hstack([z, np.ones((n, 1))])
    beta = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ beta))
        reg = np.r_[beta[:-1], 0.0]
        g = C * a.T @ (sw * (p - y)) + reg
        h = C * (a * (sw * p * (1 - p))[:, None]).T @ a + np.diag(np.r_[np.ones(a.shape[1] - 1), 0.0])
        beta -= np.linalg.solve(h, g)
    return 1 / (1 + np.exp(-a @ beta))


def test_logistic_regression_matches_direct_solution(spark):
    df, x, y = _frame(spark)
    model = MD.fit(df, MD.logistic_spec(), features=["f1", "f2", "f3"])
    got = np.array([r.prob_up for r in MD.score(model, df).select("prob_up").collect()])
    want = _newton(x, y)
    assert np.max(np.abs(got - want)) < 1e-4


@pytest.mark.parametrize("spec", [MD.forest_spec(trees=20), MD.boosted_spec(rounds=20)])
def test_trees_learn_a_planted_signal(spark, spec):
    df, _, _ = _frame(spark, n=600)
    train, test = df.limit(400), df.subtract(df.limit(400))
    model = MD.fit(train, spec, features=["f1", "f2", "f3"])
    scored = MD.score(model, test)
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.6


def test_probabilities_sum_to_one(spark):
    df, _, _ = _frame(spark, n=200)
    for spec in (MD.logistic_spec(), MD.forest_spec(trees=5), MD.boosted_spec(rounds=5)):
        scored = MD.score(MD.fit(df, spec, features=["f1", "f2", "f3"]), df)
        worst = scored.select(F.max(F.abs(F.col("prob_up") + F.col("prob_down") - 1))).first()[0]
        assert worst < 1e-9


@pytest.mark.parametrize("spec", [MD.logistic_spec(), MD.forest_spec(trees=40), MD.boosted_spec(rounds=60)])
def test_group_learners(spark, spec):
    _, x, y = _frame(spark, n=1200)
    model = LN.from_bytes(LN.to_bytes(MD.fit_rows(x[:800], y[:800], spec)))
    up = LN.probability_up(model, x[800:])
    assert ((up >= 0.5) == y[800:]).mean() > 0.7
    if spec.name == "Logistic Regression":
        assert np.abs(LN.probability_up(MD.fit_rows(x, y, spec), x) - _newton(x, y)).max() < 1e-6


def _plain_tree(bins, g, h, used, columns, node_rows, depth, l1=0.01, l2=1.0, least=3.0):
    """Value of each row's leaf, by trying every split of every node."""
    rows = node_rows[used[node_rows]]

    def worth(r):
        return max(abs(g[r].sum()) - l1, 0) ** 2 / (h[r].sum() + l2)

    tried = []
    for c in columns if depth else ():
        for cut in range(LN.BINS - 1):
            left = bins[c, rows] <= cut
            if min(h[rows[left]].sum(), h[rows[~left]].sum()) >= least:
                tried.append((worth(rows[left]) + worth(rows[~left]) - worth(rows), c, cut))
    gain, c, cut = max(tried, default=(0, 0, 0), key=lambda t: t[0])
    if gain <= 1e-12:
        total = g[rows].sum()
        return {r: -np.sign(total) * max(abs(total) - l1, 0) / (h[rows].sum() + l2) for r in node_rows}
    left = bins[c, node_rows] <= cut
    return {k: v for side in (left, ~left) for k, v in _plain_tree(bins, g, h, used, columns, node_rows[side], depth - 1, l1, l2, least).items()}


def test_a_boosted_tree_takes_the_best_split_of_every_node():
    rng = np.random.default_rng(8)
    bins = LN.binned(rng.normal(size=(300, 4)))[0]
    used, columns = rng.random(300) < 0.85, np.array([0, 1, 3])
    g, h = rng.normal(size=300) + (bins[1] > 20) - (bins[3] > 40), rng.uniform(0.1, 0.3, size=300)
    (_, _, value), leaf = LN._boosted_tree(bins, columns, g * used, h * used, used, 3, 0.01, 1.0, 3.0)
    want = _plain_tree(bins, g, h, used, columns, np.arange(300), 3)
    np.testing.assert_allclose(value[leaf], [want[r] for r in range(300)], atol=1e-9)


def test_a_bagged_tree_counts_only_the_features_that_a_node_draws(monkeypatch):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(500, 45))
    counted, count = [], np.bincount
    monkeypatch.setattr(LN.np, "bincount", lambda *a, **k: counted.append(len(a[0])) or count(*a, **k))
    LN.fit_forest(x, (x[:, 0] > 0).astype(int), trees=1, depth=5, min_leaf=30, seed=1)
    assert sum(counted) <= 500 * (1 + 5 * 6 + 6)


def test_folds_with_one_class_predict_that_class(spark):
    rows = [("A", "15m", k * 900, k, 180, int(k >= 90) * (k % 2), float(k)) for k in range(180)]
    rows = spark.createDataFrame(rows, "symbol string, interval_name string, ts long, _li long, _n long, label int, f double")
    fitted = WF.fit_folds(rows, [WF.Candidate(spec) for spec in MD.default_specs()], ["f"])
    got = WF.score_folds(SG.tested(rows), fitted, ["f"]).collect()
    assert len(got) == 3 * 150
    assert {(r.prediction, r.prob_up) for r in got if r.fold <= 3} == {(0, 0.0)}


def test_fits_take_the_newest_rows_before_the_gap(spark):
    rows = spark.range(180).selectExpr("id AS _li", "180L AS _n")
    found = WF.training_sets(rows, limit=40).groupBy("fold").agg(F.min("_li"), F.count("*")).orderBy("fold").collect()
    assert [tuple(r) for r in found] == [(f, max(30 * f - 16 - 40, 0), min(40, 30 * f - 16)) for f in range(1, 6)]


def test_later_rows_change_no_forecast(spark):
    rng = np.random.default_rng(3)
    made = [("A", "15m", k * 900, k, 300, int(rng.integers(0, 2)), *map(float, rng.normal(size=45))) for k in range(300)]
    names = "symbol string, interval_name string, ts long, _li long, _n long, target_up_4h int, " + ", ".join(f"`{f}` double" for f in MODEL_FEATURES)
    specs = [MD.logistic_spec(), MD.boosted_spec(rounds=5)]

    def forecasts(rows):
        bars = spark.createDataFrame(rows, names)
        return {(r.model, r.ts): r.prob_up for r in WF.predictions(bars, bars.withColumn("label", bars.target_up_4h), specs).collect() if r.fold < 5}

    later = [(*row[:5], 1 - row[5], *(2 * x for x in row[6:])) if row[3] >= 250 else row for row in made]
    assert forecasts(made) == forecasts(later)
    assert len(forecasts(made)) == 3 * 200


def test_bundles_round_trip(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(s, "15m", k, int(rng.integers(0, 2)), *map(float, rng.normal(size=45))) for s in "AB" for k in range(90)]
    names = ", ".join(f"`{f}` double" for f in MODEL_FEATURES)
    rows = spark.createDataFrame(rows, f"symbol string, interval_name string, ts long, label int, {names}")
    rows = rows.selectExpr("*", "ts AS _li", "90L AS _n")
    board = spark.createDataFrame([("A", "15m", "Random Forest", True), ("B", "15m", "Logistic Regression", True)],
                                  "symbol string, interval_name string, model string, best_classifier boolean")
    saved = MJ.save_bundles(rows, board, str(tmp_path / "models"))
    assert {(r.symbol, r.model, len(r.features)) for r in saved.collect()} == {("A", "Random Forest", 45), ("B", "Logistic Regression", 45)}
    latest = rows.where("ts = 89")
    fresh = MD.score_series(latest, MD.fit_series(rows, board, MD.default_specs()))
    key = ["symbol", "prediction", "prob_up"]
    assert sorted(fresh.select(key).collect()) == sorted(MD.score_series(latest, saved).select(key).collect())
    with pytest.raises(Exception, match="the rows lack"):
        MD.score_series(latest.drop("RSI"), saved).collect()


def test_pooled_training_labels_end_before_the_test(spark):
    rows = [(s, i, 1704067200 + step * k) for s, i, step in (("A", "15m", 900), ("B", "4h", 14400)) for k in range(300)]
    folded = MJ.pooled_folds(spark.createDataFrame(rows, "symbol string, interval_name string, ts bigint")).collect()
    length = {"15m": 900, "4h": 14400}
    for f in range(1, 6):
        known = [r.ts + 16 * length[r.interval_name] for r in folded if r.fold == f and r.role == "train"]
        assert max(known, default=0) < min(r.ts for r in folded if r.fold == f and r.role == "test")


def test_pooled_folds_never_train_on_later_times(spark):
    rows = spark.createDataFrame([(s, "15m", 1704067200 + 900 * i) for s in ("A", "B") for i in range(200)],
                                 "symbol string, interval_name string, ts bigint")
    folded = MJ.pooled_folds(rows).collect()
    for f in range(1, 6):
        train = [r.ts for r in folded if r.fold == f and r.role == "train"]
        test = [r.ts for r in folded if r.fold == f and r.role == "test"]
        assert max(train) < min(test)
        assert len({r.symbol for r in folded if r.fold == f and r.role == "test"}) == 2


def test_summed_newton_steps_equal_the_fit_in_one_task(spark, monkeypatch):
    rng = np.random.default_rng(9)
    made = []
    for symbol, n in (("A", 400), ("B", 150), ("one", 120)):
        for k in range(n):
            x = rng.normal(size=2) * [1, 50]
            made.append((symbol, "15m", k * 900, k, n, int(symbol != "one" and x[0] + x[1] / 50 + rng.normal() > 0), *map(float, x), 3.0))
    rows = spark.createDataFrame(made, "symbol string, interval_name string, ts long, _li long, _n long, label int, f double, g double, flat double")
    features = ["f", "g", "flat"]
    whole = WF.fit_folds(rows, [WF.Candidate(MD.logistic_spec())], features)
    monkeypatch.setattr(NT, "CHUNK_ROWS", 37)
    monkeypatch.setattr(NT, "ADDED", 2)
    summed = NT.fit_logistic_folds(rows, features)
    assert summed.columns == whole.columns
    bodies = [{(r.symbol, r.fold): LN.from_bytes(r.body) for r in fitted.collect()} for fitted in (whole, summed)]
    assert len(bodies[0]) == 15 and bodies[0].keys() == bodies[1].keys()
    x = np.column_stack([rng.normal(size=50), rng.normal(size=50) * 50, np.full(50, 3.0)])
    for key, model in bodies[0].items():
        np.testing.assert_allclose(LN.probability_up(bodies[1][key], x), LN.probability_up(model, x), atol=1e-6)


def _made_up_bars(count, width=7, seed=3):
    """Random features, one of them with few values, and classes that depend on some of them."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, width))
    x[:, 2] = x[:, 2].round()
    return x, (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=count) > 0).astype(np.int32)


def test_forests_that_differ_in_depth_alone_are_grown_once(monkeypatch):
    x, y = _made_up_bars(900)
    specs = [MD.forest_spec(trees=8, depth=d) for d in (2, 5, 4)] + [MD.forest_spec(trees=8, depth=3, min_leaf=60)]
    alone = [MD.fit_rows(x, y, spec) for spec in specs]
    grown, fit = [], LN.fit_forest
    monkeypatch.setattr(LN, "fit_forest", lambda *a, **k: grown.append(k["depth"]) or fit(*a, **k))
    together = MD.fit_all(x, y, specs)
    assert sorted(grown) == [3, 5]
    for one, other in zip(alone, together):
        assert one.keys() == other.keys() and all((one[k] == other[k]).all() for k in one)


def test_many_rows_are_counted_for_two_features_at_once(monkeypatch):
    count = LN.PAIRED_ROWS + 500
    x, y = _made_up_bars(count)
    bins, columns, used = LN.binned(x)[0], np.arange(7), np.ones(count, bool)
    g, h = 0.5 - y, np.full(count, 0.25)
    passes, add = [], np.bincount
    monkeypatch.setattr(LN.np, "bincount", lambda *a, **k: passes.append(len(a[0])) or add(*a, **k))
    (_, _, value), leaf = LN._boosted_tree(bins, columns, g, h, used, 1, 0.01, 1.0, 3.0)
    assert sum(passes) <= 6 * count
    want = _plain_tree(bins, g, h, used, columns, np.arange(count), 1)
    np.testing.assert_allclose(value[leaf], [want[r] for r in range(count)], atol=1e-9)


def test_scores_follow_the_limits_of_every_node():
    x, y = _made_up_bars(700)
    x[5, 0], x[6, 1] = np.nan, np.inf
    model = MD.fit_rows(*_made_up_bars(2_000, seed=4), MD.forest_spec(trees=6, depth=4))
    votes = np.zeros(len(x))
    for feature, limit, value in zip(model["feature"], model["limit"], model["value"]):
        for k, row in enumerate(x):
            node = 0
            for _ in range(4):
                node = 2 * node + 1 + int(row[feature[node]] > limit[node])
            votes[k] += value[node] / 6
    np.testing.assert_allclose(LN.probability_up(model, x), votes, atol=1e-12)


def test_the_training_job_fits_every_final_model_once(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(5)
    # Random numbers stand for the features of two series.
    rows = [(s, "15m", 900 * k, k, 90, int(rng.integers(0, 2)), *map(float, rng.normal(size=45))) for s in "AB" for k in range(90)]
    names = ", ".join(f"`{f}` double" for f in MODEL_FEATURES)
    rows = spark.createDataFrame(rows, f"symbol string, interval_name string, ts long, _li long, _n long, label int, {names}")
    every = spark.createDataFrame([(s, "15m", m) for s in "AB" for m in ("Random Forest", "Logistic Regression")], "symbol string, interval_name string, model string")
    specs = [MD.logistic_spec(), MD.forest_spec(trees=5)]
    models = materialize(MD.fit_series(rows, every, specs))
    board = every.withColumn("best_classifier", (F.col("symbol") == "A") == (F.col("model") == "Random Forest"))
    monkeypatch.setattr(MD, "fit_series", None)
    saved = MJ.save_bundles(rows, board, str(tmp_path / "models"), models)
    body = {(r.symbol, r.model): r.body for r in models.collect()}
    assert {(r.symbol, r.model): r.body for r in saved.collect()} == {k: body[k] for k in (("A", "Random Forest"), ("B", "Logistic Regression"))}


def test_metrics_of_all_models_come_from_one_pass(spark, monkeypatch):
    # Made-up forecasts: the first model is right twice, the second never.
    made = [("A", "15m", 1, m, y, int(up > 0.5), up) for m, ups in (("one", (0.9, 0.2)), ("two", (0.1, 0.8))) for y, up in zip((1, 0), ups)]
    pred = spark.createDataFrame(made, "symbol string, interval_name string, fold int, model string, label int, prediction int, prob_up double")
    day = "timestamp'2024-01-01'"
    extents = spark.sql(f"SELECT 'A' symbol, '15m' interval_name, 1 fold, {day} train_from, {day} train_to, {day} test_from, {day} test_to, 9L train_size, 2L test_size")
    passes, auc = [], MJ.M.roc_auc
    monkeypatch.setattr(MJ.M, "roc_auc", lambda *a, **k: passes.append(1) or auc(*a, **k))
    got = {r.model: (r.accuracy, r.roc_auc, r.test_size) for r in MJ.model_fold_metrics(extents, pred).collect()}
    assert got == {"one": (1.0, 1.0, 2), "two": (0.0, 0.0, 2)} and len(passes) == 1
