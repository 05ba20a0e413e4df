"""Hold-out fitness of feature subsets, one at a time or many at once.

The examples are split once by the name hash, cut from their lineage with a
reliable checkpoint and kept in memory, so every fit reads the same rows and a
lost executor only re-reads the checkpoint. The penalised logistic models of a
batch are fitted together, so each pass over the training rows advances all of
them, and a subset fitted once is never fitted again. Any other MLlib estimator
is fitted once per subset, several at a time. All candidates of a batch are then
scored in shared passes over the test rows, which are packed like the training rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensel.operators import metrics as M
from gensel.operators.areas import areas_of_models, areas_of_scores
from gensel.operators.batch_fit import BatchFitter, FitJob
from gensel.operators.examples import ordered_subset, with_split
from gensel.operators.model import FittedEstimator, FittedSubset, ModelParams, fit_estimator
from gensel.operators.packed import any_unknown, pack
from gensel.operators.tree_fit import TreeGrower, grower
from gensel.sources.roster import FeatureCatalog, TableFeatures

SUBSET_BATCH = 5000  # subsets on the driver at a time when a table of them is scored
SCORE_CHUNK = 48  # candidates scored per job; bounds the size of generated code
ROWS_PER_TASK = 150_000  # examples per partition of the prepared split


class DegenerateSplitError(ValueError):
    """Raised when a side of the split lacks a class, which leaves the score undefined."""


def held(prepared: DataFrame, rows: int) -> DataFrame:
    """Keeps rows in memory for the many passes that follow, in tasks of a fair size."""
    return spread(prepared, rows).persist(StorageLevel.MEMORY_AND_DISK)


def spread(prepared: DataFrame, rows: int, once: bool = False) -> DataFrame:
    """Deals rows to as many tasks as many passes over them should have.

    A task gets about ``ROWS_PER_TASK`` of them, so small tables are not cut into
    tiny tasks whose scheduling dominates, and large ones use the cluster. Rows that
    are read only ``once`` are not moved if their tasks already occupy the cluster.
    """
    current = prepared.rdd.getNumPartitions()
    parallel = prepared.sparkSession.sparkContext.defaultParallelism
    target = max(-(-rows // ROWS_PER_TASK), min(current, parallel) if rows > ROWS_PER_TASK else 1)
    if target > current and not (once and current >= parallel):
        prepared = prepared.repartition(target)
    elif target < current:
        prepared = prepared.coalesce(target)
    return prepared


class SubsetEvaluator:
    """Scores feature subsets of one examples table on one fixed split."""

    def __init__(
        self,
        examples: DataFrame,
        catalog: FeatureCatalog | TableFeatures,
        label: str = "label",
        params: ModelParams | None = None,
        parallelism: int = 8,
        keep: Sequence[str] = (),
        split_column: str | None = None,
        checkpoint: bool = True,
        features: Sequence[str] | None = None,
        key: str = "name",
    ):
        """``features`` names those that will be fitted (default: all); no other is stored."""
        self.catalog = catalog
        self.label = label
        self.params = params or ModelParams()
        self.parallelism = max(1, parallelism)
        self.keep = list(keep)
        features = ordered_subset(catalog, catalog.model_features if features is None else features)
        if split_column is None:
            examples = with_split(examples, key)
            split_column = "train"
        prepared = examples.select(*self.keep, F.col(label).cast("int").alias(label), *features,
                                   F.col(split_column).alias("_train"))
        # Cut the lineage first, so the examples are computed once; the class
        # counts of both sides then come from the checkpoint files.
        if checkpoint:
            prepared = prepared.checkpoint(eager=True)
        counts = {
            (r["_train"], r[label]): r["n"]
            for r in prepared.groupBy("_train", label).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        self.n_train = counts.get((True, 0), 0) + counts.get((True, 1), 0)
        self.n_test = counts.get((False, 0), 0) + counts.get((False, 1), 0)
        self.train_counts = (counts.get((True, 0), 0), counts.get((True, 1), 0))
        self.test_counts = (counts.get((False, 0), 0), counts.get((False, 1), 0))
        # Fitting and scoring keep their rows packed, so only other estimators and metrics read them from here.
        packable = spread(prepared, self.n_train + self.n_test, once=True)
        self._packable = packable.where(F.col("_train")).drop("_train")
        self._packable_test = packable.where(~F.col("_train")).drop("_train")
        self._packed_test: DataFrame | None = None
        prepared = spread(prepared, self.n_train + self.n_test)
        self.train = prepared.where(F.col("_train")).drop("_train").persist(StorageLevel.MEMORY_AND_DISK)
        self.test = prepared.where(~F.col("_train")).drop("_train").persist(StorageLevel.MEMORY_AND_DISK)
        self._memo: dict[tuple, FittedSubset | FittedEstimator] = {}
        self._stored = features
        #: Weights and intercept of each fitted core, and the features outside it that would get a weight.
        self._cores: dict[tuple, tuple[dict[str, float], float]] = {}
        self._pulled: dict[tuple, set[str]] = {}
        self._fitter: BatchFitter | None = None
        self._scores: dict[str, dict] = {"aupr": {}, "auroc": {}, "rmse": {}}

    def check_classes(self) -> None:
        """Fails with a clear message when a side of the split lacks a class."""
        if min(self.train_counts) == 0:
            raise DegenerateSplitError(f"training examples need both labels, got (neg, pos) = {self.train_counts}")
        if self.n_test == 0:
            raise DegenerateSplitError("there are no test examples")

    def close(self) -> None:
        if self._fitter:
            self._fitter.close()
            self._fitter = None
        if self._packed_test:
            self._packed_test.unpersist()
            self._packed_test = None
        self.train.unpersist()
        self.test.unpersist()

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        self.close()

    # -- fitting -----------------------------------------------------------

    def subset_key(self, subset: Iterable[str]) -> tuple:
        return tuple(ordered_subset(self.catalog, list(subset)))

    def fit(self, subset: Iterable[str]) -> FittedSubset | FittedEstimator:
        return self.fit_many([subset])[0]

    def fit_many(self, subsets: Sequence[Iterable[str]]) -> list:
        """The model of each subset; every distinct one is fitted once."""
        keys = [self.subset_key(s) for s in subsets]
        todo = [k for k in dict.fromkeys(keys) if k not in self._memo]
        if todo:
            self.check_classes()
            self._fit_new(todo)
        return [self._memo[k] for k in keys]

    def _fit_new(self, keys: list[tuple]) -> None:
        """Fits each subset through its core, the few features that the penalty lets in.

        A weight stays zero while its gradient is below the L1 part of the
        penalty. So a model solves every subset that holds the features with a
        weight and no other whose gradient reaches that bound. A core is guessed
        from the model without weights; while its own model does not solve the
        subset, it takes in the features that prevent this.
        """
        if self._fitter is None:
            self._fitter = BatchFitter(self._packable, self._stored, self.label)
        self._fit_cores([()])
        cores: dict[tuple, tuple] = {}
        while keys := [k for k in keys if not self._solved(k)]:
            if cores:
                cores = {k: tuple(f for f in k if f in cores[k] or f in self._pulled[cores[k]]) for k in keys}
            else:
                cores = dict(zip(keys, self._fitter.guess([FitJob(k, self.params) for k in keys]), strict=True))
            self._fit_cores(cores.values())

    def _fit_cores(self, cores: Iterable[tuple]) -> None:
        bound = 0.999 * self.params.reg_param * self.params.elastic_net_param
        new = [c for c in dict.fromkeys(cores) if c not in self._cores]
        for core, (model, gradient) in zip(new, self._fitter.fit([FitJob(c, self.params) for c in new]), strict=True):
            self._cores[core] = {f: w for f, w in zip(core, model.coefficients, strict=True) if w != 0.0}, model.intercept
            self._pulled[core] = {f for f, g in gradient.items() if g >= bound and f not in core}

    def _solved(self, key: tuple) -> bool:
        """Whether the model of a known core is the subset's own, which is then remembered."""
        for core, (weights, intercept) in self._cores.items():
            if weights.keys() <= set(key) and self._pulled[core].isdisjoint(key):
                self._memo[key] = FittedSubset(key, intercept, tuple(weights.get(f, 0.0) for f in key))
                return True
        return False

    @property
    def n_fits(self) -> int:
        """Models that were fitted, not taken from another subset."""
        return sum(1 for core in self._cores if core)

    # -- scoring -----------------------------------------------------------

    def scored_test_rows(self, subset: Iterable[str], keep: Sequence[str] = ()) -> DataFrame:
        """Test rows with margin, probability and prediction of the subset's model."""
        return self.fit(subset).scored(self.test, [*keep, self.label])

    def _exploded_scores(self, fitted: Sequence[FittedSubset], by: Sequence[str]) -> DataFrame:
        """One row per test row and candidate: its margin and the 0/1 prediction."""
        margins = F.array(*[f.margin() for f in fitted])
        rows = self.test.select(*by, self.label, F.posexplode(margins).alias("_candidate", "_margin"))
        return rows.withColumn("_prediction", (F.col("_margin") > 0).cast("int"))

    def aupr_many(self, subsets: Sequence[Iterable[str]], by: Sequence[str] = ()) -> list:
        """Exact test AUPR of each subset, in input order (one value or a per-group dict)."""
        return self._ranking_many(subsets, "aupr", by)

    def score_table(self, subsets: DataFrame, path: str) -> DataFrame:
        """``features, aupr`` of every distinct array ``features`` in ``subsets``, written to ``path``.

        The subsets are read, scored and appended in batches, so a table of any
        length passes the driver in bounded pieces.
        """
        spark, schema = subsets.sparkSession, "features array<string>, aupr double"
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
        distinct = subsets.where("features is not null").select("features").distinct()
        rows = (list(r["features"]) for r in distinct.toLocalIterator())
        while batch := list(islice(rows, SUBSET_BATCH)):
            scores = list(zip(batch, self.aupr_many(batch), strict=True))
            spark.createDataFrame(scores, schema).coalesce(1).write.mode("append").parquet(path)
        return spark.read.schema(schema).parquet(path)

    def auroc_many(self, subsets: Sequence[Iterable[str]], by: Sequence[str] = ()) -> list:
        """Exact test AUROC of each subset, in input order (one value or a per-group dict)."""
        return self._ranking_many(subsets, "auroc", by)

    def evaluate_many(self, subsets: Sequence[Iterable[str]], evaluator: Evaluator) -> list:
        """A caller's MLlib metric of each subset's test rows: ``rawPrediction`` (the margin), ``prediction``, label."""
        fitted = self.fit_many(subsets)
        values = self._scores.setdefault(f"evaluator {evaluator.uid}", {})

        def score(model: FittedSubset | FittedEstimator) -> float:
            rows = model.scored(self.test, [self.label]).withColumnRenamed("margin", "rawPrediction")
            return evaluator.evaluate(rows.withColumn("prediction", F.col("prediction").cast("double")))

        todo = {f.signature: f for f in fitted if f.signature not in values}
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            values.update(zip(todo, pool.map(score, todo.values()), strict=True))
        return [values[f.signature] for f in fitted]

    def _ranking_many(self, subsets: Sequence[Iterable[str]], metric: str, by: Sequence[str]) -> list:
        fitted = self.fit_many(subsets)
        values: dict[tuple, object] = {} if by else self._scores[metric]
        uniq = [k for k in dict.fromkeys(f.signature for f in fitted) if k not in values]
        by_key = {f.signature: f for f in fitted}
        for start in range(0, len(uniq), SCORE_CHUNK):
            chunk = uniq[start:start + SCORE_CHUNK]
            values.update(zip(chunk, self._areas([by_key[k] for k in chunk], metric, by), strict=True))
        return [values.get(f.signature) for f in fitted]

    def _areas(self, fitted: Sequence[FittedSubset], metric: str, by: Sequence[str]) -> list:
        if by:
            return self._exploded_areas(fitted, metric, by)
        if self._packed_test is None:
            numbers = [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(self._stored)]
            rows = self._packable_test.where(F.col(self.label).isNotNull())
            self._packed_test = pack(rows.select(F.col(self.label).cast("double").alias("_y"), *numbers))
            self._complete = not any_unknown(self._packed_test)
        if self._complete:
            return [getattr(one, metric) for one in areas_of_models(self._packed_test, self._stored, fitted, self.n_test)]
        found = areas_of_scores(self.test, [f.margin() for f in fitted], self.label, self.n_test)
        return [getattr(one, metric) for (one,) in found]

    def _exploded_areas(self, fitted: Sequence[FittedSubset | FittedEstimator], metric: str, by: Sequence[str]) -> list:
        area = M.area_under_pr if metric == "aupr" else M.area_under_roc
        buckets = M.auto_buckets(self.n_test * len(fitted))
        found: list = [{} if by else None for _ in fitted]
        for r in area(self._exploded_scores(fitted, by), "_margin", self.label, ["_candidate", *by], buckets).collect():
            if by:
                found[r["_candidate"]][tuple(r[b] for b in by)] = r[metric]
            else:
                found[r["_candidate"]] = r[metric]
        return found

    def rmse_many(self, subsets: Sequence[Iterable[str]]) -> list:
        """Test RMSE of the hard 0/1 predictions of each subset, in input order."""
        fitted = self.fit_many(subsets)
        values = self._scores["rmse"]
        uniq = [k for k in dict.fromkeys(f.signature for f in fitted) if k not in values]
        by_key = {f.signature: f for f in fitted}
        for start in range(0, len(uniq), SCORE_CHUNK):
            chunk = uniq[start:start + SCORE_CHUNK]
            long = self._exploded_scores([by_key[k] for k in chunk], ())
            for r in M.hard_prediction_metrics(long, "_prediction", self.label, ["_candidate"]).collect():
                values[chunk[r["_candidate"]]] = r["rmse"]
        return [values.get(f.signature) for f in fitted]

    def aupr(self, subset: Iterable[str]) -> float:
        return self.aupr_many([subset])[0]


class EstimatorEvaluator(SubsetEvaluator):
    """Scores feature subsets with the caller's own MLlib classifier or regressor.

    A test row's score is the probability of label 1, or what a regressor
    predicts. The empty subset scores all rows alike.
    """

    def __init__(self, examples: DataFrame, catalog: FeatureCatalog | TableFeatures, estimator: Estimator, **settings):
        super().__init__(examples, catalog, **settings)
        self.estimator = estimator
        self._trees: list[FittedEstimator] = []
        self._n_fits = 0
        self._grower: TreeGrower | None = None
        self._grows = True

    def close(self) -> None:
        if self._grower:
            self._grower.close()
            self._grower = None
        super().close()

    @property
    def n_fits(self) -> int:
        return self._n_fits

    def fit(self, subset: Iterable[str]) -> FittedSubset | FittedEstimator:
        """The subset's own model; scores may come from an earlier one that predicts the same."""
        found = super().fit(subset)
        key = self.subset_key(subset)
        if found.features != key:
            found = self._memo[key] = fit_estimator(self.train, key, self.label, self.estimator)
        return found

    def _fit_new(self, keys: list[tuple]) -> None:
        def fit(key: tuple) -> FittedSubset | FittedEstimator:
            if key:
                return fit_estimator(self.train, key, self.label, self.estimator)
            n_neg, n_pos = self.train_counts
            return FittedSubset((), math.log(n_pos / n_neg), ())

        # Only trees of earlier calls are reused, in the order in which they were fitted.
        known = {k: tree for k in keys if (tree := self._known(k)) is not None}
        new = [k for k in keys if k not in known]
        with ThreadPoolExecutor(max_workers=self.parallelism) as pool:
            found = list(pool.map(fit, new))
        self._n_fits += len(new)
        self._memo.update(known)
        self._memo.update(zip(new, found, strict=True))
        self._trees += [m for m in found if isinstance(m, FittedEstimator) and isinstance(m.model, DecisionTreeRegressionModel)]

    def _known(self, key: tuple) -> FittedEstimator | None:
        """An earlier tree that this subset grows too.

        A tree takes the best split among all features. Without those that it
        never split on, it therefore grows the same.
        """
        for tree in self._trees:
            used = {tree.features[i] for i in tree.model.featureImportances.indices.tolist()}
            if used <= set(key) <= set(tree.features):
                return tree
        return None

    def _ranking_many(self, subsets: Sequence[Iterable[str]], metric: str, by: Sequence[str]) -> list:
        """Trees are grown and scored together where that is possible; other models are fitted one by one."""
        self.check_classes()
        if self._grows and not by and self._grower is None:
            self._grower = grower(self.train, self.test, self._stored, self.label, self.estimator, self.n_train)
            self._grows = self._grower is not None
        if by or self._grower is None:
            return super()._ranking_many(subsets, metric, by)
        keys, values = [self.subset_key(s) for s in subsets], self._scores[metric]
        new = [k for k in dict.fromkeys(keys) if k not in values]
        values.update((k, getattr(one, metric)) for k, one in zip(new, self._grower.areas(new), strict=True))
        return [values[k] for k in keys]

    def _areas(self, fitted: Sequence[FittedSubset | FittedEstimator], metric: str, by: Sequence[str]) -> list:
        return self._exploded_areas(fitted, metric, by)

    def _exploded_scores(self, fitted: Sequence[FittedSubset | FittedEstimator], by: Sequence[str]) -> DataFrame:
        rows = [f.scored(self.test, [*by, self.label]).withColumn("_candidate", F.lit(i)) for i, f in enumerate(fitted)]
        return reduce(DataFrame.unionAll, rows).withColumnsRenamed({"margin": "_margin", "prediction": "_prediction"})
