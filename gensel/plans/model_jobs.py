"""Jobs that fit the penalised logistic model or score features on the hold-out split."""

from __future__ import annotations

import itertools
import random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensel.operators import metrics as M
from gensel.operators.evaluate import SubsetEvaluator
from gensel.operators.examples import mask_features_zero as zero_mask
from gensel.operators.examples import ordered_subset, with_split
from gensel.operators.model import ModelParams
from gensel.plans.common import DEFAULT_SCORE_FEATURE, DEFAULT_SUBSET, dataset_path, examples, read_table
from gensel.sources.requests import resolve_requests
from gensel.sources.roster import MODEL_SLOTS


def _subset_row(spark, ev: SubsetEvaluator, subset) -> DataFrame:
    features = ordered_subset(ev.catalog, subset)
    aupr = ev.aupr(features)
    return spark.createDataFrame(
        [(features, ev.n_train, ev.n_test, aupr)],
        "features array<string>, n_train bigint, n_test bigint, aupr double",
    )


def evaluate_feature_subset(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """Test AUPR of the model fitted on one subset (default Marking and Finishing)."""
    ex, cat = examples(spark, base_dir)
    with SubsetEvaluator(ex, cat, features=subset) as ev:
        return _subset_row(spark, ev, subset)


def evaluate_feature_subset_compat(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """As :func:`evaluate_feature_subset`, on examples built with the original tag rules."""
    ex, cat = examples(spark, base_dir, compat=True)
    with SubsetEvaluator(ex, cat, features=subset) as ev:
        return _subset_row(spark, ev, subset)


def evaluate_subset_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores every requested subset after resolving its loosely written names.

    Resolution runs on Spark; the distinct resolved subsets are fitted
    concurrently and scored in batches. Scores are written keyed by request_id.
    """
    ex, cat = examples(spark, base_dir)
    requests = read_table(spark, base_dir, "subset_requests")
    catalog_df = read_table(spark, base_dir, "feature_catalog")
    resolved = resolve_requests(requests, catalog_df)
    with SubsetEvaluator(ex, cat) as ev:
        scores = ev.score_table(resolved.where("valid"), dataset_path(spark, base_dir, "requested_subsets"))
    out = resolved.join(scores, "features", "left").select(
        "request_id",
        "valid",
        "features",
        F.when(F.col("valid"), F.size("features")).cast("int").alias("n_features"),
        "aupr",
    )
    path = dataset_path(spark, base_dir, "request_scores")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_holdout_rows(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """Margin, probability and prediction of every test example under one subset's model."""
    ex, cat = examples(spark, base_dir)
    with SubsetEvaluator(ex, cat, keep=("feed", "line_no", "slot"), features=subset) as ev:
        return ev.scored_test_rows(subset, keep=("feed", "line_no", "slot")).select(
            "feed", "line_no", "slot", "label", "margin", "probability", "prediction"
        )


def model_coefficients(spark: SparkSession, base_dir: str, subset=None) -> DataFrame:
    """Weights (in the features' own units) and intercept of one subset's model."""
    ex, cat = examples(spark, base_dir)
    subset = cat.model_features if subset is None else subset
    with SubsetEvaluator(ex, cat) as ev:
        fitted = ev.fit(subset)
        rows = [(n, w, w == 0.0) for n, w in zip(fitted.features, fitted.coefficients)]
        rows.append(("intercept", fitted.intercept, False))
        return spark.createDataFrame(rows, "term string, coefficient double, is_zero boolean")


def _test_examples(spark, base_dir, features=None, keep=()):
    """Test-side examples with ``features`` (default: all), checkpointed for the passes that follow."""
    ex, cat = examples(spark, base_dir, keep=keep)
    test = with_split(ex).where(~F.col("train")).select("label", *keep, *(features or cat.model_features))
    return test.checkpoint(eager=True), cat


def area_under_roc(spark: SparkSession, base_dir: str, feature: str = DEFAULT_SCORE_FEATURE) -> DataFrame:
    """AUROC and AUPR of one raw feature used as the score on the test examples."""
    test, _ = _test_examples(spark, base_dir, [feature])
    res = M.ranking_metrics(test, feature, "label")
    return res.select(F.lit(feature).alias("score_feature"), "n_pos", "n_neg", "auroc", "aupr")


def area_under_pr_by_group(spark: SparkSession, base_dir: str, feature: str = DEFAULT_SCORE_FEATURE) -> DataFrame:
    """AUPR of one raw feature score within each nationality."""
    test, _ = _test_examples(spark, base_dir, [feature], ("nationality",))
    return M.area_under_pr(test, feature, "label", ["nationality"]).select("nationality", "n_pos", "n_neg", "aupr")


def area_under_roc_by_group(spark: SparkSession, base_dir: str, feature: str = DEFAULT_SCORE_FEATURE) -> DataFrame:
    """AUROC of one raw feature score within each nationality."""
    test, _ = _test_examples(spark, base_dir, [feature], ("nationality",))
    return M.area_under_roc(test, feature, "label", ["nationality"]).select("nationality", "n_pos", "n_neg", "auroc")


def score_curve_points(spark: SparkSession, base_dir: str, feature: str = DEFAULT_SCORE_FEATURE) -> DataFrame:
    """Exact PR and ROC curve points of one raw feature score."""
    test, _ = _test_examples(spark, base_dir, [feature])
    return M.score_curve(test, feature, "label")


def area_under_pr_binned(spark: SparkSession, base_dir: str, feature: str = DEFAULT_SCORE_FEATURE) -> DataFrame:
    """AUPR of one raw feature score from a curve of at most 1000 points."""
    test, _ = _test_examples(spark, base_dir, [feature])
    return M.area_under_pr_binned(test, feature, "label", 1000)


def single_feature_score_aupr(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUPR and AUROC of each named feature used directly as a score.

    The test rows are unpivoted to (slot, score, label), so one grouped curve
    computation serves all 30 features.
    """
    test, cat = _test_examples(spark, base_dir)
    long = test.select(
        "label",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("slot"), F.col(n).alias("score")) for s, n in enumerate(cat.model_features)])
        ).alias("e"),
    ).select("label", "e.slot", "e.score")
    res = M.ranking_metrics(long, "score", "label", ["slot"])
    names = read_table(spark, base_dir, "feature_catalog").select(F.col("slot").cast("int"), F.col("name").alias("feature"))
    return res.join(F.broadcast(names), "slot").select(F.col("slot").cast("int"), "feature", "aupr", "auroc")


def rmse_hard_prediction(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """RMSE and error rate of one subset's hard predictions on the test examples."""
    ex, cat = examples(spark, base_dir)
    with SubsetEvaluator(ex, cat, features=subset) as ev:
        scored = ev.scored_test_rows(subset)
        return M.hard_prediction_metrics(scored, "prediction", "label").select("n_test", "error_rate", "rmse")


def confusion_counts(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """tp, fp, tn, fn, precision and recall of one subset's model at margin 0."""
    ex, cat = examples(spark, base_dir)
    with SubsetEvaluator(ex, cat, features=subset) as ev:
        scored = ev.scored_test_rows(subset)
        m = M.hard_prediction_metrics(scored, "prediction", "label")
        return m.select(
            "tp",
            "fp",
            "tn",
            "fn",
            F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
            F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        )


def holdout_metrics_report(spark: SparkSession, base_dir: str, subset=None) -> DataFrame:
    """AUPR, AUROC and RMSE of one subset's model (default all 30) on the same test rows."""
    ex, cat = examples(spark, base_dir)
    subset = cat.model_features if subset is None else subset
    with SubsetEvaluator(ex, cat) as ev:
        fitted = ev.fit(subset)
        scored = ev.scored_test_rows(subset)
        rank = M.ranking_metrics(scored, "margin", "label").first()
        hard = M.hard_prediction_metrics(scored, "prediction", "label").first()
        return spark.createDataFrame(
            [(list(fitted.features), hard["n_test"], fitted.n_nonzero, rank["aupr"], rank["auroc"], hard["rmse"])],
            "features array<string>, n_test bigint, n_nonzero int, aupr double, auroc double, rmse double",
        )


def evaluate_subset_by_nationality(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET) -> DataFrame:
    """AUPR of one model's test margins within each nationality."""
    ex, cat = examples(spark, base_dir, keep=("nationality",))
    with SubsetEvaluator(ex, cat, keep=("nationality",), features=subset) as ev:
        scored = ev.scored_test_rows(subset, keep=("nationality",))
        res = M.area_under_pr(scored, "margin", "label", ["nationality"])
        return res.select("nationality", (F.col("n_pos") + F.col("n_neg")).alias("n_test"), "n_pos", "aupr")


def single_feature_fitness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitness of each one-feature subset and whether its weight survives the penalty.

    One feature needs no fit. Its weight is nonzero if the covariance with the
    label, in units of the feature's spread, exceeds the L1 part of the penalty.
    The model then ranks by the feature, in the covariance's direction;
    otherwise all scores tie.
    """
    ex, cat = examples(spark, base_dir)
    names, params = cat.model_features, ModelParams()
    rows = with_split(ex).select("train", "label", *names).checkpoint()
    slope = [F.try_divide(F.covar_pop(n, "label"), F.stddev_samp(n)).alias(n) for n in names]
    g = rows.where("train").agg(*slope).first()
    kept = [abs(g[n] or 0.0) > params.reg_param * params.elastic_net_param for n in names]
    sign = [(1 if g[n] > 0 else -1) if k else 0 for n, k in zip(names, kept, strict=True)]
    score = F.posexplode(F.array(*[F.col(n) * s for n, s in zip(names, sign, strict=True)]))
    area = M.area_under_pr(rows.where("not train").select("label", score.alias("slot", "score")), "score", "label", ["slot"])
    named = spark.createDataFrame(list(zip(range(len(names)), names, kept, strict=True)), "slot int, feature string, nonzero boolean")
    return named.join(area, "slot", "left").select("slot", "feature", "nonzero", "aupr")


def pairwise_subset_fitness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitness of all 435 two-feature subsets on one shared split."""
    ex, cat = examples(spark, base_dir)
    names = cat.model_features
    pairs = list(itertools.combinations(range(MODEL_SLOTS), 2))
    subsets = [[names[a], names[b]] for a, b in pairs]
    with SubsetEvaluator(ex, cat) as ev:
        fitted = ev.fit_many(subsets)
        auprs = ev.aupr_many(subsets)
    rows = [(a, b, names[a], names[b], f.n_nonzero, v) for (a, b), f, v in zip(pairs, fitted, auprs)]
    return spark.createDataFrame(
        rows, "slot_a int, slot_b int, feature_a string, feature_b string, n_nonzero int, aupr double"
    )


def random_subset_baseline(spark: SparkSession, base_dir: str, draws: int = 200, seed: int = 7) -> DataFrame:
    """Fitness of ``draws`` seeded random masks: the baseline a search must beat."""
    ex, cat = examples(spark, base_dir)
    masks = []
    for d in range(draws):
        rng = random.Random(f"{seed}:baseline:{d}")
        masks.append([rng.randint(0, 1) for _ in range(MODEL_SLOTS)])
    subsets = [[cat.model_features[s] for s, b in enumerate(m) if b] for m in masks]
    with SubsetEvaluator(ex, cat) as ev:
        auprs = ev.aupr_many(subsets)
    rows = [(d, m, sum(m), a) for d, (m, a) in enumerate(zip(masks, auprs))]
    return spark.createDataFrame(rows, "draw int, mask array<int>, n_selected int, fitness double")


def evaluate_subset_random_split(spark: SparkSession, base_dir: str, subset=DEFAULT_SUBSET, seed: int = 12) -> DataFrame:
    """Scores a subset the way older searches did, for comparison with their logs.

    Examples follow the original tag rules, unselected features are zeroed (not
    dropped), the masked rows get a fresh seeded random 70/30 row split, and
    AUPR comes from MLlib's evaluator with its default 1000-bin curve. Unlike
    the name-hash split, one player's rows can land on both sides and the split
    depends on partitioning.
    """
    ex, cat = examples(spark, base_dir, compat=True)
    names = cat.model_features
    chosen = set(ordered_subset(cat, subset))
    masked = zero_mask(ex, cat, [1 if n in chosen else 0 for n in names])
    train, test = masked.randomSplit([0.7, 0.3], seed=seed)
    assembler = VectorAssembler(inputCols=names, outputCol="features")
    lr = LogisticRegression(maxIter=100, regParam=0.3, elasticNetParam=0.8, labelCol="label", family="binomial")
    train_v = assembler.transform(train).select("features", F.col("label").cast("double").alias("label")).persist()
    test_v = assembler.transform(test).select("features", F.col("label").cast("double").alias("label")).persist()
    model = lr.fit(train_v)
    aupr = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderPR").evaluate(model.transform(test_v))
    n_train, n_test = train_v.count(), test_v.count()
    train_v.unpersist()
    test_v.unpersist()
    return spark.createDataFrame(
        [([n for n in names if n in chosen], n_train, n_test, float(aupr))],
        "features array<string>, n_train bigint, n_test bigint, aupr double",
    )


def feature_label_association(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature on the training examples: class means, covariance, g and correlation.

    ``g = covar_pop(x, label) / stddev_samp(x)``; a model on x alone keeps a
    nonzero weight exactly when |g| exceeds 0.3 * 0.8 = 0.24.
    """
    ex, cat = examples(spark, base_dir)
    train = with_split(ex).where(F.col("train"))
    long = train.select(
        F.col("label").cast("double").alias("y"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(n).cast("double").alias("x")) for s, n in enumerate(cat.model_features)])).alias("e"),
    ).select("y", "e.slot", "e.x")
    agg = long.groupBy("slot").agg(
        F.avg(F.when(F.col("y") == 1, F.col("x"))).alias("mean_pos"),
        F.avg(F.when(F.col("y") == 0, F.col("x"))).alias("mean_neg"),
        F.covar_pop("x", "y").alias("covar"),
        F.stddev_samp("x").alias("stddev"),
        F.corr("x", "y").alias("corr"),
    )
    g = F.when(F.col("stddev") != 0, F.col("covar") / F.col("stddev"))
    names = read_table(spark, base_dir, "feature_catalog").select(F.col("slot").cast("int"), F.col("name").alias("feature"))
    return agg.withColumn("g", g).join(F.broadcast(names), "slot").select(
        F.col("slot").cast("int"),
        "feature",
        "mean_pos",
        "mean_neg",
        "covar",
        "stddev",
        "g",
        "corr",
        F.coalesce(F.abs("g") > 0.24, F.lit(False)).alias("active_alone"),
    )
