"""Subset fitness, the one-feature rule, and a small seeded search."""

import math

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gensel.operators import metrics as M
from gensel.operators.batch_fit import BatchFitter, FitJob
from gensel.operators.evaluate import SubsetEvaluator
from gensel.operators.model import ModelParams
from gensel.plans.common import examples


@pytest.fixture(scope="module")
def ev(spark, data_root):
    ex, cat = examples(spark, f"{data_root}/sf0.001")
    e = SubsetEvaluator(ex, cat)
    yield e
    e.close()


def test_empty_subset_scores_the_positive_rate(ev):
    n_neg, n_pos = ev.test_counts
    assert ev.aupr([]) == pytest.approx(n_pos / (n_pos + n_neg))


def test_one_feature_rule(ev, spark):
    # With g = covar_pop(x, y) / stddev_samp(x) on train, a lone feature keeps a
    # weight exactly when |g| > 0.24, and then test rows rank as sign(g) * x.
    stats = ev.train.agg(
        *[F.covar_pop(F.col(n).cast("double"), F.col("label").cast("double")).alias(f"c{i}") for i, n in enumerate(ev.catalog.model_features)],
        *[F.stddev_samp(n).alias(f"s{i}") for i, n in enumerate(ev.catalog.model_features)],
    ).first()
    names = ev.catalog.model_features
    fitted = ev.fit_many([[n] for n in names])
    auprs = ev.aupr_many([[n] for n in names])
    for i, (n, f, a) in enumerate(zip(names, fitted, auprs)):
        g = stats[f"c{i}"] / stats[f"s{i}"] if stats[f"s{i}"] else 0.0
        if abs(g) > 0.245:
            assert f.n_nonzero == 1
            sign = 1.0 if g > 0 else -1.0
            direct = M.area_under_pr(ev.test.withColumn("_s", F.col(n) * sign), "_s", "label").first()["aupr"]
            assert a == pytest.approx(direct, abs=1e-9)
        elif abs(g) < 0.235:
            assert f.n_nonzero == 0


def test_repeated_subsets_are_fitted_once(ev):
    before = ev.n_fits
    ev.aupr_many([["Marking", "Finishing"], ["Finishing", "Marking"], ["Marking", "Finishing", "Marking"]])
    assert ev.n_fits <= before + 1


def test_margins_equal_weights_times_values(ev):
    f = ev.fit(["Marking", "Finishing", "Speed"])
    rows = ev.scored_test_rows(["Marking", "Finishing", "Speed"], keep=("Marking", "Finishing", "Speed")).limit(20).collect()
    for r in rows:
        want = f.intercept + sum(w * r[n] for n, w in zip(f.features, f.coefficients))
        assert r["margin"] == pytest.approx(want, abs=1e-9)
        assert r["prediction"] == (1 if r["margin"] > 0 else 0)


def test_fit_meets_elastic_net_optimality(ev):
    # Objective: mean log-loss + 0.3 * (0.8 * sum|w'| + 0.1 * sum w'^2), with w' the
    # weights on features scaled to unit training standard deviation. At the optimum
    # the intercept's gradient is zero, each nonzero w'_j has
    # g'_j + 0.06 w'_j + 0.24 sign(w'_j) = 0, and each zero one has |g'_j| <= 0.24.
    subset = ["Marking", "Finishing", "Speed", "Weak_foot", "Attacking_Position"]
    f = ev.fit(subset)
    margin = f.margin()
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    resid = p - F.col("label")
    row = ev.train.agg(
        F.avg(resid).alias("g0"),
        *[F.avg(resid * F.col(n)).alias(f"g_{n}") for n in subset],
        *[F.stddev_samp(n).alias(f"s_{n}") for n in subset],
    ).first()
    assert abs(row["g0"]) < 1e-4
    for n, w in zip(f.features, f.coefficients):
        sd = row[f"s_{n}"]
        g, ws = row[f"g_{n}"] / sd, w * sd
        if w != 0.0:
            assert abs(g + 0.06 * ws + 0.24 * (1 if ws > 0 else -1)) < 2e-3
        else:
            assert abs(g) <= 0.24 + 2e-3


def mllib_fit(rows, features, params):
    """Weights and intercept of MLlib's own solver."""
    lr = LogisticRegression(maxIter=500, tol=1e-12, regParam=params.reg_param, elasticNetParam=params.elastic_net_param)
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
    model = lr.fit(assembled.select("features", F.col("label").cast("double").alias("label")))
    return [*model.coefficients, model.intercept]


def test_models_fitted_together_equal_mllib(ev):
    names = ev.catalog.model_features
    some = F.col("Speed") % 3 != 0
    fitter = BatchFitter(ev.train, names, "label", [F.lit(True), some])
    weak = ModelParams(reg_param=0.01)
    jobs = [FitJob(tuple(names), weak), FitJob(tuple(names[3:20]), weak, 1), FitJob(tuple(names[:9]), ModelParams(0.0)),
            FitJob((), weak), FitJob(tuple(names), ModelParams(0.1, 0.0), 1)]
    for job, (model, _) in zip(jobs, fitter.fit(jobs), strict=True):
        if job.features:
            want = mllib_fit(ev.train.where(some) if job.rows else ev.train, job.features, job.params)
            assert [*model.coefficients, model.intercept] == pytest.approx(want, abs=1e-4)
        else:
            n_neg, n_pos = ev.train_counts
            assert model.intercept == pytest.approx(math.log(n_pos / n_neg))


def test_a_generation_takes_few_passes(ev):
    names = ev.catalog.model_features
    fitter = BatchFitter(ev.train, names, "label")
    before = fitter.passes
    fitter.fit([FitJob(tuple(names[i:]), ModelParams(reg_param=0.05)) for i in range(20)])
    assert fitter.passes - before <= 12


def test_features_are_measured_in_two_passes(ev):
    fitter = BatchFitter(ev.train, ev.catalog.model_features, "label")
    assert fitter.passes == 2
    fitter.close()


def test_reused_optima_equal_fresh_fits(ev):
    names = ev.catalog.model_features
    subsets = [names, names[3:26], names[:12], names[10:], names[::2], names[1::2]]
    for subset in subsets:
        shared = ev.fit(subset)
        fresh = mllib_fit(ev.train, shared.features, ev.params)
        assert [*shared.coefficients, shared.intercept] == pytest.approx(fresh, abs=1e-4)


def test_only_the_named_features_are_stored(spark, data_root):
    ex, cat = examples(spark, f"{data_root}/sf0.001")
    with SubsetEvaluator(ex, cat, features=["Marking", "Finishing"]) as small:
        assert set(small.train.columns) == {"label", "Marking", "Finishing"}
