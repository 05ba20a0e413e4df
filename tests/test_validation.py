"""Cross-validation, backtests, stepwise selection, resampling and drift against plain Python. All rows are made up."""

import hashlib
import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from gensel.operators import evaluate
from gensel.operators.batch_fit import BatchFitter, FitJob
from gensel.operators.evaluate import EstimatorEvaluator
from gensel.sources.roster import TableFeatures

FEATURES = ("a", "b", "c")
START = datetime(2025, 3, 1)


def h(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def players():
    rng = random.Random(4)
    rows = []
    for n in range(900):
        label = rng.randint(0, 1)
        values = [rng.randint(0, 9) + 3 * label, rng.randint(0, 9) + label, rng.randint(0, 9)]
        rows.append((f"player {n % 700}", START + timedelta(hours=3 * n), label, *values))
    return rows


@pytest.fixture(scope="module")
def table(spark, players):
    return spark.createDataFrame(players, "name string, received_at timestamp, label int, a int, b int, c int").cache()


def slow_area(rows):
    """AUPR of (score, label, times) rows as a trapezoid sum over distinct scores."""
    positives = sum(t for _, y, t in rows if y)
    if not positives:
        return None
    tp = fp = area = 0
    before = None
    for score in sorted({s for s, _, t in rows if t}, reverse=True):
        p = sum(t for s, y, t in rows if s == score and y)
        tp, fp = tp + p, fp + sum(t for s, y, t in rows if s == score and not y)
        precision = tp / (tp + fp)
        area += p / positives * (precision + (precision if before is None else before)) / 2
        before = precision
    return area


def margin(model, row):
    return model.intercept + sum(w * row[3 + FEATURES.index(f)] for f, w in zip(model.features, model.coefficients, strict=True))


def fitted(spark, rows, features=FEATURES, **params):
    part = spark.createDataFrame(rows, "name string, received_at timestamp, label int, a int, b int, c int")
    job = FitJob(tuple(features))
    return BatchFitter(part, FEATURES, "label").fit([job._replace(params=job.params.__class__(**params))])[0][0]


def best_tree_share(rows, features, depth, least):
    """Scores of a greedy tree: a function from a row to its leaf's share of label 1."""
    share = sum(r[2] for r in rows) / len(rows)
    impurity = lambda part: len(part) * (p := sum(r[2] for r in part) / len(part)) * (1 - p)
    best = (1e-9, None)
    for f in features if depth else ():
        values = sorted({r[3 + FEATURES.index(f)] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            sides = [[r for r in rows if (r[3 + FEATURES.index(f)] <= (low + high) / 2) is side] for side in (True, False)]
            gain = impurity(rows) - sum(map(impurity, sides))
            if min(map(len, sides)) >= least and gain > best[0] + 1e-9:
                best = (gain, (f, (low + high) / 2, sides))
    if best[1] is None:
        return lambda r: share
    f, limit, sides = best[1]
    left, right = (best_tree_share(side, features, depth - 1, least) for side in sides)
    return lambda r: (left if r[3 + FEATURES.index(f)] <= limit else right)(r)


def test_any_estimator_can_be_the_model(table, players):
    tree = DecisionTreeRegressor(maxDepth=3, maxBins=1000, minWeightFractionPerNode=0.01)
    subsets = [FEATURES, ("a",), ("b", "c"), (), ("a", "b")]
    with EstimatorEvaluator(table, TableFeatures(FEATURES), tree) as ev:
        found = [ev.aupr(s) for s in subsets]  # one by one, so that earlier trees are reused
        assert ev.aupr_many(subsets) == found
        rmse = ev.rmse_many([("a",)])[0]
    train = [r for r in players if h("split:12:" + r[0]) / 2**32 < 0.7]
    test = [r for r in players if h("split:12:" + r[0]) / 2**32 >= 0.7]
    for subset, area in zip(subsets, found, strict=True):
        score = best_tree_share(train, subset, 3, len(train) / 100)
        assert area == pytest.approx(slow_area([(round(score(r), 9), r[2], 1) for r in test]), abs=1e-6)
        if subset == ("a",):
            assert rmse == pytest.approx(math.sqrt(sum((score(r) > 0.5) != r[2] for r in test) / len(test)))


def test_trees_of_a_generation_are_grown_together(table, monkeypatch):
    def alone(*_):
        raise AssertionError("a tree was fitted on its own")

    monkeypatch.setattr(evaluate, "fit_estimator", alone)
    with EstimatorEvaluator(table, TableFeatures(FEATURES), DecisionTreeRegressor(maxDepth=3, maxBins=1000)) as ev:
        assert all(0 < a <= 1 for a in ev.aupr_many([FEATURES, ("a",), ("b", "c"), ()]))


def test_filters_that_grow_give_the_models_of_plain_ones(table):
    limits = [START + timedelta(days=d) for d in (20, 50, 90)]
    since = sum((F.col("received_at") >= F.lit(t)).cast("int") for t in limits)
    jobs = [FitJob(FEATURES, rows=i) for i in range(3)]
    plain = BatchFitter(table, FEATURES, "label", [F.col("received_at") < F.lit(t) for t in limits])
    growing = BatchFitter(table, FEATURES, "label", since=since, n_filters=3)
    for i, ((one, _), (other, _)) in enumerate(zip(plain.fit(jobs), growing.fit(jobs), strict=True)):
        assert plain.counts(i) == growing.counts(i)
        assert [*one.coefficients, one.intercept] == pytest.approx([*other.coefficients, other.intercept], abs=1e-8)
