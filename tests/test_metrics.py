"""Exact curve metrics against hand-worked values, MLlib and a brute force."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from gensel.operators import metrics as M

# score, label, prediction; worked by hand: AUPR 61/72, AUROC 0.75, RMSE sqrt(0.4).
SCORES = [(0.9, 1, 1), (0.8, 0, 1), (0.8, 1, 1), (0.4, 1, 0), (0.2, 0, 0)]


def brute_force(rows):
    """AUPR and AUROC from the definitions, in plain Python."""
    P = sum(1 for _, y in rows if y == 1)
    N = len(rows) - P
    scores = sorted({s for s, _ in rows}, reverse=True)
    tp = fp = 0
    prev = None
    aupr = auroc = 0.0
    for s in scores:
        p = sum(1 for x, y in rows if x == s and y == 1)
        n = sum(1 for x, y in rows if x == s and y == 0)
        tp += p
        fp += n
        prec = tp / (tp + fp)
        aupr += p / P * (prec + (prec if prev is None else prev)) / 2
        auroc += n / N * (2 * tp - p) / (2 * P)
        prev = prec
    return aupr, auroc


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_hand_worked_values(spark, buckets):
    df = spark.createDataFrame(SCORES, "score double, label int, prediction int")
    r = M.ranking_metrics(df, "score", "label", (), buckets).first()
    assert r["aupr"] == pytest.approx(61 / 72, abs=1e-12)
    assert r["auroc"] == pytest.approx(0.75, abs=1e-12)
    h = M.hard_prediction_metrics(df, "prediction", "label").first()
    assert h["rmse"] == pytest.approx(0.632456, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 7, 64])
def test_random_groups_match_brute_force(spark, buckets):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 40)), rng.randint(0, 1)) for g in range(4) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, score double, label int")
    got = {r["g"]: r for r in M.ranking_metrics(df, "score", "label", ["g"], buckets).collect()}
    for g in range(4):
        aupr, auroc = brute_force([(s, y) for gg, s, y in rows if gg == g])
        assert got[g]["aupr"] == pytest.approx(aupr, abs=1e-12)
        assert got[g]["auroc"] == pytest.approx(auroc, abs=1e-12)


def test_matches_mllib_exact_curve(spark):
    rng = random.Random(9)
    rows = [(rng.gauss(0, 1) + y, y) for y in [rng.randint(0, 1) for _ in range(500)]]
    df = spark.createDataFrame(rows, "score double, label int")
    ours = M.ranking_metrics(df, "score", "label", (), 8).first()
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    dd = df.withColumn("label", F.col("label").cast("double"))
    assert ours["aupr"] == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(dd), abs=1e-12)
    assert ours["auroc"] == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(dd), abs=1e-12)


def test_group_without_positive_or_negative(spark):
    df = spark.createDataFrame([(1, 0.5, 0), (1, 0.2, 0), (2, 0.5, 1), (2, 0.1, 1)], "g int, score double, label int")
    got = {r["g"]: r for r in M.ranking_metrics(df, "score", "label", ["g"]).collect()}
    assert got[1]["aupr"] is None and got[1]["auroc"] is None
    assert got[2]["aupr"] == pytest.approx(1.0) and got[2]["auroc"] is None


def test_binned_is_exact_with_few_scores_and_close_with_many(spark):
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 50)), rng.randint(0, 1)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "score double, label int")
    exact, _ = brute_force(rows)
    r = M.area_under_pr_binned(df, "score", "label", 1000).first()
    assert r["aupr"] == pytest.approx(exact, abs=1e-12) and r["n_points"] == len({s for s, _ in rows})
    many = [(rng.random() + y * 0.3, y) for y in [rng.randint(0, 1) for _ in range(5000)]]
    df2 = spark.createDataFrame(many, "score double, label int")
    r2 = M.area_under_pr_binned(df2, "score", "label", 100).first()
    assert r2["n_points"] <= 100
    assert r2["aupr"] == pytest.approx(brute_force(many)[0], abs=0.01)


@pytest.mark.parametrize("by", [[], ["g"]])
def test_thousands_of_buckets_match_brute_force(spark, monkeypatch, by):
    monkeypatch.setattr(M, "ROWS_PER_BUCKET", 2)
    rng = random.Random(9)
    rows = [(n % 2, rng.randrange(20_000) / 7, rng.randint(0, 1)) for n in range(10_000)]
    assert M.auto_buckets(len(rows)) == 5000
    df = spark.createDataFrame(rows, "g int, score double, label int")
    for r in M.ranking_metrics(df, "score", "label", by).collect():
        own = sorted(((s, y) for g, s, y in rows if not by or g == r["g"]), reverse=True)
        counts = {}
        for s, y in own:
            counts.setdefault(s, [0, 0])[1 - y] += 1
        total_p, total_n = (sum(c[i] for c in counts.values()) for i in (0, 1))
        tp = fp = aupr = auroc = 0
        before = None
        for p, n in counts.values():
            tp, fp = tp + p, fp + n
            precision = tp / (tp + fp)
            aupr += p / total_p * (precision + (precision if before is None else before)) / 2
            auroc += n / total_n * (2 * tp - p) / (2 * total_p)
            before = precision
        assert (r["aupr"], r["auroc"]) == (pytest.approx(aupr), pytest.approx(auroc))
