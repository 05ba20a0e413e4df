"""Jobs checked against values worked out from their own input rows or against laws of their results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gensel.operators import evaluate
from gensel.plans import model_jobs, roster_jobs
from gensel.plans.common import examples, roster


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.001"


def test_quartiles_and_distinct_names(spark, base):
    typed, _, cat = roster(spark, base)
    records = typed.select("nationality", "name", *cat.all_columns).collect()
    for row in roster_jobs.approx_feature_quantiles(spark, base).collect():
        values = sorted(r[cat.column(row["slot"])] for r in records)
        exact = [values[math.ceil(p * len(values)) - 1] for p in (0.25, 0.5, 0.75)]
        assert [row["q25"], row["q50"], row["q75"]] == exact
    names = defaultdict(list)
    for r in records:
        names[r["nationality"]].append(r["name"])
    found = roster_jobs.approx_distinct_names(spark, base).collect()
    assert {r["nationality"]: r["n_records"] for r in found} == {k: len(v) for k, v in names.items()}
    for r in found:
        assert r["approx_names"] == pytest.approx(len(set(names[r["nationality"]])), rel=0.1)


def test_names_that_differ_in_form_only(spark, base, tmp_path):
    # Made-up players: one valid line is copied under other names.
    typed, _, _ = roster(spark, base)
    line = typed.join(spark.read.parquet(f"{base}/roster_lines.parquet"), ["feed", "line_no"]).select("line").first()[0]
    names = ["Ann  Lee", "ann lee", "ANN LEE", "ann lee", "Bo", "Cy"]
    rows = [("f", n, name + line[line.index(",") :]) for n, name in enumerate(names)]
    lines = spark.createDataFrame(rows, "feed string, line_no long, line string")
    lines.withColumn("received_at", F.lit("2024-01-01").cast("timestamp")).write.parquet(f"{tmp_path}/roster_lines.parquet")
    spark.read.parquet(f"{base}/feature_catalog.parquet").write.parquet(f"{tmp_path}/feature_catalog.parquet")
    found = roster_jobs.near_duplicate_names(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("ann lee", 3, 4, ["ANN LEE", "Ann  Lee", "ann lee"])]


def test_hard_prediction_reports_agree_with_the_scored_rows(spark, base):
    rows = model_jobs.score_holdout_rows(spark, base).collect()
    pairs = [(r["label"], r["prediction"]) for r in rows]
    counts = model_jobs.confusion_counts(spark, base).first()
    want = [pairs.count(x) for x in ((1, 1), (0, 1), (0, 0), (1, 0))]
    assert [counts[c] for c in ("tp", "fp", "tn", "fn")] == want
    wrong = sum(a != b for a, b in pairs) / len(pairs)
    error = model_jobs.rmse_hard_prediction(spark, base).first()
    assert (error["n_test"], error["error_rate"]) == (len(pairs), pytest.approx(wrong))
    assert error["rmse"] == pytest.approx(math.sqrt(wrong))
    weights = {r["term"]: r["coefficient"] for r in model_jobs.model_coefficients(spark, base, ("Marking", "Finishing")).collect()}
    ex, _ = examples(spark, base)
    inputs = {(r["feed"], r["line_no"], r["slot"]): r for r in ex.collect()}
    for r in rows[:50]:
        x = inputs[r["feed"], r["line_no"], r["slot"]]
        margin = weights["intercept"] + sum(weights[f] * x[f] for f in ("Marking", "Finishing"))
        assert r["margin"] == pytest.approx(margin, abs=1e-6)
