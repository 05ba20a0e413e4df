"""Fitted models: the penalised logistic one and those of any MLlib estimator.

The penalised model minimises mean log-loss + regParam * (alpha * L1 +
(1 - alpha) / 2 * L2) on features scaled to unit training standard deviation,
intercept unpenalised, like MLlib's binomial ``LogisticRegression`` with
standardisation on. The defaults are 0.3 and 0.8, a strong L1 penalty that zeroes
weak features. :mod:`gensel.operators.batch_fit` fits it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ModelParams:
    reg_param: float = 0.3
    elastic_net_param: float = 0.8
    max_iter: int = 100
    tol: float = 1e-6


@dataclass(frozen=True)
class FittedSubset:
    """Weights (in the features' own units) and intercept of one fitted subset."""

    features: tuple
    intercept: float
    coefficients: tuple = field(default=())

    @property
    def n_nonzero(self) -> int:
        return sum(1 for w in self.coefficients if w != 0.0)

    @property
    def signature(self) -> tuple:
        """Equal for models that score every row alike."""
        return self.intercept, *((f, w) for f, w in zip(self.features, self.coefficients) if w != 0.0)

    def margin(self) -> Column:
        """intercept + sum(w_j * x_j) as a JVM-side column expression."""
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coefficients):
            if w != 0.0:
                expr = expr + F.col(name).cast("double") * F.lit(float(w))
        return expr

    def scored(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return score_rows(df, self, keep)


def score_rows(df: DataFrame, fitted: FittedSubset, keep: Sequence[str]) -> DataFrame:
    """Adds margin, probability and the 0/1 prediction (margin > 0) to the kept columns."""
    margin = fitted.margin()
    return df.select(*keep, margin.alias("margin")).select(
        *keep,
        "margin",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))).alias("probability"),
        (F.col("margin") > 0).cast("int").alias("prediction"),
    )


@dataclass(frozen=True)
class FittedEstimator:
    """A fitted MLlib model and the features it was fitted on."""

    features: tuple
    model: Model

    @property
    def signature(self) -> tuple:
        return self.features, self.model.uid

    def scored(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Adds the score as ``margin`` and ``probability``, and the 0/1 prediction, to the kept columns.

        The score is the probability of label 1, failing that the raw
        prediction for it, failing that the prediction.
        """
        rows = self.model.transform(_assembled(df, self.features, keep))
        score = F.col("prediction")
        for column in ("rawPrediction", "probability"):
            if column in rows.columns:
                score = vector_to_array(column)[1]
        label = (F.col("prediction") > 0.5).cast("int").alias("prediction")
        return rows.select(*keep, score.alias("margin"), score.alias("probability"), label)


def _assembled(df: DataFrame, features: Sequence[str], keep: Sequence) -> DataFrame:
    rows = VectorAssembler(inputCols=list(features), outputCol="_features").transform(df)
    return rows.select(*keep, "_features")


def fit_estimator(train: DataFrame, features: Sequence[str], label: str, estimator: Estimator) -> FittedEstimator:
    """Fits a copy of the caller's estimator, with its settings, on some features."""
    own = estimator.copy({estimator.featuresCol: "_features", estimator.labelCol: "_label"})
    rows = _assembled(train, features, [F.col(label).cast("double").alias("_label")])
    return FittedEstimator(tuple(features), own.fit(rows))
