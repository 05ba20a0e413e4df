"""Exact ranking metrics (AUPR, AUROC, curve points) and hard-prediction metrics.

The curve is built relationally: group rows by distinct score, then take
running sums of positives and negatives in descending score order. A running
sum over one big window would put every distinct score of a group in one task,
so the scores are first cut into ordered buckets at approximate quantiles. Each
bucket's window runs in its own task, and a small table of bucket totals gives
every bucket the counts of all higher buckets. The result is exact: bucket
edges only decide where the work is cut, never which rows tie.

With ``p`` positives and ``n`` negatives at a score, ``tp``/``fp`` the inclusive
running sums and ``P``/``N`` the totals:

    precision = tp / (tp + fp)
    previous  = precision of the next higher score, or its own on the first
    AUPR      = sum(p / P * (precision + previous) / 2)
    AUROC     = sum(n / N * (2 * tp - p) / (2 * P))
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = None  # chosen from the row count
ROWS_PER_BUCKET = 2_000_000  # distinct scores one window task sorts


def auto_buckets(n_rows: int) -> int:
    """Buckets needed so that a window task sorts about ``ROWS_PER_BUCKET`` rows."""
    return int(max(1, -(-n_rows // ROWS_PER_BUCKET)))


def _with_bucket(grouped: DataFrame, score: str, buckets: int) -> DataFrame:
    """Adds the ordered bucket index of each distinct score, found by binary search over approximate quantiles."""
    probs = [i / buckets for i in range(1, buckets)]
    edges = grouped.approxQuantile(score, probs, 0.25 / buckets) if probs else []
    edges = sorted({float(e) for e in edges if math.isfinite(e)})
    if not edges:
        return grouped.withColumn("bucket", F.lit(0.0))
    splits = [-math.inf, *edges, math.inf]
    return Bucketizer(splits=splits, inputCol=score, outputCol="bucket", handleInvalid="keep").transform(grouped)


def curve_points(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    times: str | None = None,
) -> DataFrame:
    """One row per (group, distinct score): p, n, tp, fp, p_total, n_total, precision, previous.

    Rows with a NULL score or label are ignored. ``times`` names a column that
    says how often each row counts (default: once).
    """
    by = list(by)
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    if buckets is None:
        buckets = auto_buckets(base.count())
    weight = F.col(times).cast("long") if times else F.lit(1).cast("long")
    positive = F.col(label).cast("long") * weight
    grouped = base.groupBy(*by, score).agg(F.sum(positive).alias("p"), F.sum(weight - positive).alias("n"))
    grouped = _with_bucket(grouped, score, buckets)

    desc = F.col(score).desc()
    in_bucket = Window.partitionBy(*by, "bucket").orderBy(desc)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = grouped.select(
        *by,
        score,
        "bucket",
        "p",
        "n",
        F.sum("p").over(running).alias("tp_in"),
        F.sum("n").over(running).alias("fp_in"),
        F.row_number().over(in_bucket).alias("rn_in"),
    )
    totals = grouped.groupBy(*by, "bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    higher = Window.partitionBy(*by).orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by,
        "bucket",
        F.coalesce(F.sum("bp").over(higher), F.lit(0)).alias("off_tp"),
        F.coalesce(F.sum("bn").over(higher), F.lit(0)).alias("off_fp"),
        F.sum("bp").over(whole).alias("p_total"),
        F.sum("bn").over(whole).alias("n_total"),
    )
    joined = local.join(offsets, on=[*by, "bucket"], how="inner")
    tp = F.col("off_tp") + F.col("tp_in")
    fp = F.col("off_fp") + F.col("fp_in")
    out = joined.select(
        *by,
        score,
        "bucket",
        "rn_in",
        "p",
        "n",
        tp.alias("tp"),
        fp.alias("fp"),
        "p_total",
        "n_total",
        "off_tp",
        "off_fp",
    ).withColumn("precision", F.col("tp") / (F.col("tp") + F.col("fp")))
    prev_in = F.lag("precision").over(Window.partitionBy(*by, "bucket").orderBy(desc))
    prev_off = F.when(
        (F.col("off_tp") + F.col("off_fp")) > 0,
        F.col("off_tp") / (F.col("off_tp") + F.col("off_fp")),
    )
    return out.withColumn("previous", F.coalesce(prev_in, prev_off, F.col("precision"))).drop(
        "rn_in", "off_tp", "off_fp"
    )


def area_under_pr(
    df: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
    times: str | None = None,
) -> DataFrame:
    """Exact trapezoid AUPR per group: (by..., n_pos, n_neg, aupr, n_points).

    NULL when a group has no positive; 1 when it has no negative. ``times`` is as
    in :func:`curve_points`.
    """
    pts = curve_points(df, score, label, by, buckets, times)
    term = F.try_divide(F.col("p"), F.col("p_total")) * (F.col("precision") + F.col("previous")) / 2
    return pts.groupBy(*by).agg(
        F.max("p_total").alias("n_pos"),
        F.max("n_total").alias("n_neg"),
        F.when(F.max("p_total") > 0, F.sum(term)).alias("aupr"),
        F.count(F.lit(1)).cast("int").alias("n_points"),
    )


def area_under_roc(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Exact AUROC per group, tied scores counting half: (by..., n_pos, n_neg, auroc).

    NULL when a group lacks positives or negatives.
    """
    pts = curve_points(df, score, label, by, buckets)
    term = F.try_divide(F.col("n"), F.col("n_total")) * F.try_divide(
        2 * F.col("tp") - F.col("p"), 2 * F.col("p_total")
    )
    return pts.groupBy(*by).agg(
        F.max("p_total").alias("n_pos"),
        F.max("n_total").alias("n_neg"),
        F.when((F.max("p_total") > 0) & (F.max("n_total") > 0), F.sum(term)).alias("auroc"),
    )


def ranking_metrics(
    df: DataFrame, score: str, label: str, by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """AUPR and AUROC from one pass over the curve: (by..., n_pos, n_neg, aupr, auroc)."""
    pts = curve_points(df, score, label, by, buckets)
    pr = F.try_divide(F.col("p"), F.col("p_total")) * (F.col("precision") + F.col("previous")) / 2
    roc = F.try_divide(F.col("n"), F.col("n_total")) * F.try_divide(2 * F.col("tp") - F.col("p"), 2 * F.col("p_total"))
    return pts.groupBy(*by).agg(
        F.max("p_total").alias("n_pos"),
        F.max("n_total").alias("n_neg"),
        F.when(F.max("p_total") > 0, F.sum(pr)).alias("aupr"),
        F.when((F.max("p_total") > 0) & (F.max("n_total") > 0), F.sum(roc)).alias("auroc"),
    )


def score_curve(df: DataFrame, score: str, label: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Curve points of one score: (score, tp, fp, precision, recall, fpr), one per distinct score."""
    pts = curve_points(df, score, label, (), buckets)
    return pts.select(
        F.col(score).alias("score"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        F.col("precision"),
        F.try_divide(F.col("tp"), F.col("p_total")).alias("recall"),
        F.try_divide(F.col("fp"), F.col("n_total")).alias("fpr"),
    )


def area_under_pr_binned(
    df: DataFrame, score: str, label: str, max_points: int = 1000, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Approximate AUPR from a curve reduced to at most ``max_points`` points.

    Neighbouring distinct scores are merged into ordered bins of roughly equal
    row counts (chosen from approximate quantiles, as a distributed sort would
    sample them). Within a bin the rows are treated as tied, which is how a
    down-sampled curve works. With at most ``max_points`` distinct scores every
    score is its own bin and the value is exact. Returns (aupr, n_points).
    """
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    n_distinct = base.agg(F.count_distinct(score).alias("d")).first()["d"]
    if n_distinct <= max_points:
        binned = base.withColumn("_bin_score", F.col(score).cast("double"))
    else:
        probs = [i / max_points for i in range(1, max_points)]
        q = base.agg(F.percentile_approx(F.col(score).cast("double"), probs, 100000).alias("q")).first()["q"]
        edges = sorted({float(v) for v in q})
        # The bin's index serves as its score, which keeps the order.
        splits = [-math.inf, *edges, math.inf]
        binned = Bucketizer(splits=splits, inputCol=score, outputCol="_bin_score", handleInvalid="keep").transform(base)
    return area_under_pr(binned, "_bin_score", label, (), buckets).select("aupr", "n_points")


def hard_prediction_metrics(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts and error measures of 0/1 predictions per group.

    Returns (by..., n_test, tp, fp, tn, fn, error_rate, rmse); rmse is
    sqrt(mean((prediction - label)^2)), which for 0/1 values is sqrt(error_rate).
    """
    pr, lb = F.col(prediction).cast("int"), F.col(label).cast("int")
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum(((pr == 1) & (lb == 1)).cast("long")).alias("tp"),
        F.sum(((pr == 1) & (lb == 0)).cast("long")).alias("fp"),
        F.sum(((pr == 0) & (lb == 0)).cast("long")).alias("tn"),
        F.sum(((pr == 0) & (lb == 1)).cast("long")).alias("fn"),
        F.avg(F.pow(pr - lb, 2)).alias("mse"),
    )
    return agg.withColumn("error_rate", F.try_divide(F.col("fp") + F.col("fn"), F.col("n_test"))).withColumn(
        "rmse", F.sqrt("mse")
    ).drop("mse")
