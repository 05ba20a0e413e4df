"""Areas of many scores at once, against the curve that is built score by score."""

import math
import random

import pytest
from pyspark.sql import functions as F

from gensel.operators import areas as A
from gensel.operators import evaluate
from gensel.operators import metrics as M
from gensel.operators.batch_fit import BatchFitter
from gensel.operators.evaluate import SubsetEvaluator
from gensel.operators.model import ModelParams
from gensel.sources.roster import TableFeatures


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, 1, 1, None]), rng.random(), float(rng.randint(0, 5)), [1, rng.randint(0, 300)]) for _ in range(900)]
    rows += [(1, None, 7.0, [1, 0]), (0, 0.5, None, [1, 2])]
    return spark.createDataFrame(rows, "label int, a double, b double, times array<int>").repartition(3).persist()


@pytest.mark.parametrize("merged", [A.MERGED, 200])
def test_areas_agree_with_the_curve_of_each_score(scored, monkeypatch, merged):
    monkeypatch.setattr(A, "MERGED", merged)
    found = A.areas_of_scores(scored, [F.col("a"), F.col("b")], "label", scored.count())
    for column, (one,) in zip("ab", found, strict=True):
        want = M.ranking_metrics(scored, column, "label").first()
        assert one == pytest.approx((want["aupr"], want["auroc"]))
    found = A.areas_of_scores(scored, [F.col("a"), F.col("b")], "label", scored.count(), F.col("times"), 2)
    for column, both in zip("ab", found, strict=True):
        for i, one in enumerate(both):
            counted = scored.withColumn("w", F.get("times", F.lit(i))).where("w > 0")
            assert one.aupr == pytest.approx(M.area_under_pr(counted, column, "label", times="w").first()["aupr"])


def test_rows_without_a_label_leave_areas_open(scored):
    positive, negative = (scored.where(F.col("label") == y) for y in (1, 0))
    assert A.areas_of_scores(positive, [F.col("b")], "label", 900) == [[(1.0, None)]]
    assert A.areas_of_scores(negative, [F.col("b")], "label", 900) == [[(None, None)]]


def test_subsets_that_differ_in_useless_features_share_one_fit(spark, monkeypatch):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        label = rng.randint(0, 1)
        rows.append((f"p{i}", label, label * 5 + rng.random(), *[rng.random() for _ in range(6)]))
    names = ["good", *[f"noise{i}" for i in range(6)]]
    table = spark.createDataFrame(rows, ["name", "label", *names])
    fitted, fit = [], BatchFitter.fit
    monkeypatch.setattr(BatchFitter, "fit", lambda self, jobs: fitted.extend(jobs) or fit(self, jobs))
    with SubsetEvaluator(table, TableFeatures(tuple(names))) as ev:
        models = ev.fit_many([["good", n] for n in names[1:]] + [names, names[1:]])
    assert [j.features for j in fitted] == [(), ("good",)]
    assert len({m.signature for m in models}) == 2 and [len(m.features) for m in models] == [2] * 6 + [7, 6]


def test_a_feature_that_another_makes_useless_needs_no_fit(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        label = rng.randint(0, 1)
        rows.append((f"p{i}", label, label * 5 + rng.random(), *[label + 1.5 * rng.random() for _ in range(4)]))
    names = ["good", *[f"weaker{i}" for i in range(4)]]
    table = spark.createDataFrame(rows, ["name", "label", *names])
    fitted, fit = [], BatchFitter.fit
    monkeypatch.setattr(BatchFitter, "fit", lambda self, jobs: fitted.extend(jobs) or fit(self, jobs))
    with SubsetEvaluator(table, TableFeatures(tuple(names))) as ev:
        models = ev.fit_many([["good", n] for n in names[1:]] + [["good"]])
    assert [j.features for j in fitted] == [(), ("good",)] and len({m.signature for m in models}) == 1


def test_counts_can_be_bytes(scored):
    packed = F.udf(lambda times: bytes(min(t, 255) for t in times), "binary")("times")
    few = F.transform("times", lambda t: F.least(t, F.lit(255)))
    want, found = (A.areas_of_scores(scored, [F.col("b")], "label", 902, times, 2) for times in (few, packed))
    assert found == want


@pytest.mark.parametrize("merged", [A.MERGED, 200])
def test_models_are_scored_from_packed_rows(spark, monkeypatch, merged):
    monkeypatch.setattr(A, "MERGED", merged)
    rng = random.Random(8)
    rows = [(f"p{i}", i % 2, *[(i % 2) * 3 + rng.randint(0, 9) for _ in range(3)]) for i in range(900)]
    table = spark.createDataFrame(rows, "name string, label int, a int, b int, c int").repartition(3)
    subsets = [["a"], ["a", "b"], ["a", "b", "c"], []]
    with SubsetEvaluator(table, TableFeatures(("a", "b", "c")), params=ModelParams(0.01)) as ev:
        with monkeypatch.context() as only_packed:
            only_packed.setattr(evaluate, "areas_of_scores", None)
            found = list(zip(ev.aupr_many(subsets), ev.auroc_many(subsets), strict=True))
        for subset, both in zip(subsets, found, strict=True):
            want = M.ranking_metrics(ev.scored_test_rows(subset), "margin", "label").first()
            assert both == pytest.approx((want["aupr"], want["auroc"]))


def test_test_rows_with_an_unknown_feature_are_left_out(spark):
    rng = random.Random(9)
    rows = [(f"p{i}", i % 2, (i % 2) * 3.0 + rng.random() * 9, i % 3 > 0) for i in range(600)]
    rows += [(f"q{i}", 0, None if i else math.nan, False) for i in range(5)]
    table = spark.createDataFrame(rows, "name string, label int, a double, train boolean")
    with SubsetEvaluator(table, TableFeatures(("a",)), params=ModelParams(0.01), split_column="train") as ev:
        want = M.area_under_pr(ev.scored_test_rows(["a"]), "margin", "label").first()["aupr"]
        assert ev.aupr(["a"]) == pytest.approx(want)
