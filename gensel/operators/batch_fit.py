"""Fits many penalised logistic models together: each pass over the rows advances all of them.

A search scores a whole generation of feature subsets on the same rows. Fitted
one by one, every model reads the rows again for each of its steps. Here a task
reads its rows once a pass and sums, for every model still running, the loss and
its gradient. These sums are small, whatever the number of rows. The next step of
each model is a Newton step under the penalty. It uses the second derivatives at
the model without weights, which come from the first pass, and asks for those at
the current weights only where progress is slow.

Models may learn from different rows of the table, as in cross-validation.

The rows are packed once into blocks of the smallest exact number type and kept in
memory, as handing them over column by column takes far longer than the sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.operators.model import FittedSubset, ModelParams
from gensel.operators.packed import pack, unpacked

#: Models that advance together; bounds what a task sums up.
BATCH = 64

#: Rows that a task works on at a time, so that its numbers stay in the processor's cache.
#: A product of so many numbers of at most 2 is still finite.
STRETCH = 1000

#: Models whose features are guessed together.
GUESSED = 1024

#: A model is done when its next step changes no scaled weight by more than this.
PRECISION = 1e-9


class FitJob(NamedTuple):
    """One model to fit: its features, its penalty and the row filter, by number, that admits its rows."""

    features: tuple
    params: ModelParams = ModelParams()
    rows: int = 0


class BatchFitter:
    """Fits models on one table of training rows; ``rows`` are the filters that jobs refer to (default: all rows).

    Where each filter admits all rows of the one before it, ``since`` says so more
    briefly: it is the number of the first of ``n_filters`` filters that admits a
    row. The packed rows stay in memory until :meth:`close`.
    """

    def __init__(self, table: DataFrame, features: Sequence[str], label: str, rows: Sequence[Column] = (),
                 since: Column | None = None, n_filters: int = 1):
        self.features = list(features)
        self.growing = since is not None
        used = [F.coalesce(r, F.lit(False)).alias(f"_r{i}") for i, r in enumerate(rows or [F.lit(True)])]
        if self.growing:
            used = [F.coalesce(since, F.lit(n_filters)).cast("double").alias("_since")]
        self.n_filters = n_filters if self.growing else len(used)
        numbers = [F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(self.features)]
        columns = table.select(F.col(label).cast("double").alias("_y"), *used, *numbers)
        self.blocks = pack(columns)
        self.passes = 0
        self._measure()

    def close(self) -> None:
        self.blocks.unpersist()

    def _summed(self, part: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part(x, y, used)`` over all rows, added up in the order of the tasks.

        ``used`` has a column for every filter, or one with the first filter that admits a row.
        """
        p, f = len(self.features), 1 if self.growing else self.n_filters

        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for values in unpacked(batches, 1 + f + p):
                one = part(values[:, 1 + f : 1 + f + p], values[:, 0], values[:, 1 : 1 + f])
                total = one if total is None else total + one
            if total is not None:
                yield pd.DataFrame({"cells": [total]})

        self.passes += 1
        parts = self.blocks.mapInPandas(add, "cells array<double>").withColumn("task", F.spark_partition_id())
        cells = parts.select("task", F.posexplode("cells").alias("at", "cell")).groupBy("at")
        ordered = cells.agg(F.array_sort(F.collect_list(F.struct("task", "cell"))).alias("c"))
        found = ordered.select("at", F.aggregate("c", F.lit(0.0), lambda total, c: total + c["cell"]).alias("s"))
        return np.array([r["s"] for r in sorted(found.collect(), key=lambda r: r["at"])])

    def _measure(self) -> None:
        """Counts, means and products of the features under every filter."""
        width = len(self.features) + 1

        def totals(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
            return np.concatenate([(~np.isnan(x)).sum(axis=0), np.nansum(x, axis=0), [len(x)]])

        found = self._summed(totals)
        n_rows = found[-1] if len(found) else 0
        known, total = found[:-1].reshape(2, -1) if n_rows else np.zeros((2, width - 1))
        center = self.center = total / np.maximum(known, 1)
        growing, n_filters = self.growing, self.n_filters

        def products(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
            z = np.column_stack([np.ones(len(x)), x - center])
            squares = np.nansum(z[:, 1:] ** 2, axis=0)
            if not growing:
                return np.concatenate([squares, *[np.append((z * u[:, None]).T @ z, (y * u) @ z) for u in used.T]])
            total = np.zeros((n_filters, width + 1, width))
            for first in np.unique(used[used < n_filters]).astype(int):
                own = used[:, 0] == first
                total[first] = np.vstack([z[own].T @ z[own], y[own] @ z[own]])
            return np.append(squares, total)

        found = self._summed(products) if n_rows else np.zeros(width - 1 + self.n_filters * width * (width + 1))
        squares, found = found[: width - 1], found[width - 1 :].reshape(self.n_filters, width + 1, width)
        scale = np.sqrt(squares / np.maximum(known - 1, 1))
        self.scale = np.where(scale > 0, scale, 1.0)
        unit = np.append(1.0, self.scale)
        found = found / unit / np.append(unit, 1.0)[:, None]
        if growing:
            found = np.cumsum(found, axis=0)
        self.n = found[:, 0, 0]
        size = np.maximum(self.n, 1)[:, None]
        self.products, self.with_label = found[:, :width] / size[:, :, None], found[:, width] / size
        variance = np.diagonal(self.products, axis1=1, axis2=2) - self.products[:, 0] ** 2
        spread = np.sqrt(np.maximum(variance, 0) * size / np.maximum(size - 1, 1))
        #: Spread of each scaled feature among a filter's rows; 0 where it does not vary.
        self.spread = np.where(spread > 1e-9, spread, 0.0)

    def counts(self, rows: int = 0) -> tuple[int, int]:
        """Rows of label 0 and of label 1 that a filter admits."""
        positive = round(self.with_label[rows, 0] * self.n[rows])
        return int(self.n[rows]) - positive, positive

    def fit(self, jobs: Sequence[FitJob]) -> list[tuple[FittedSubset, dict[str, float]]]:
        """The model of every job, with the loss gradient for each scaled feature of the table.

        A weight stays zero while its gradient is below the L1 part of the
        penalty. Every job's rows must hold both labels.
        """
        return [model for at in range(0, len(jobs), BATCH) for model in self._fit_batch(jobs[at : at + BATCH])]

    def guess(self, jobs: Sequence[FitJob]) -> list[tuple]:
        """The features that each job's first step gives a weight; it takes no pass over the rows."""
        found = []
        for at in range(0, len(jobs), GUESSED):
            step = self._start(jobs[at : at + GUESSED])[-1]
            found += [tuple(f for f, s in zip(self.features, one[1:], strict=True) if s) for one in step]
        return found

    def _start(self, jobs: Sequence[FitJob]) -> tuple[np.ndarray, ...]:
        """Every job's model without weights, and its first step."""
        rows = np.array([j.rows for j in jobs])
        if any(min(self.counts(r)) == 0 for r in set(rows.tolist())):
            raise ValueError("every model needs rows of both labels")
        # One row a model; its columns are the intercept, which has no penalty, and all features.
        spread = np.column_stack([np.zeros(len(jobs)), self.spread[rows, 1:]])
        free = np.array([[True, *[f in j.features for f in self.features]] for j in jobs]) & (spread > 0)
        free[:, 0] = True
        strength = np.array([[j.params.reg_param, j.params.elastic_net_param] for j in jobs])
        l1, l2 = strength.prod(axis=1)[:, None] * spread, (strength[:, :1] * (1 - strength[:, 1:])) * spread**2
        rate = self.with_label[rows, 0]
        weights = np.zeros(spread.shape)
        weights[:, 0] = np.log(rate / (1 - rate))
        gradient = rate[:, None] * self.products[rows, 0] - self.with_label[rows]
        curvature = (rate * (1 - rate))[:, None, None] * self.products[rows]
        cost = -rate * np.log(rate) - (1 - rate) * np.log(1 - rate)
        step = newton_step(weights, gradient, curvature, free, l1, l2)
        return rows, spread, free, l1, l2, weights, gradient, curvature, cost, step

    def _fit_batch(self, jobs: Sequence[FitJob]) -> list[tuple[FittedSubset, dict[str, float]]]:
        rows, spread, free, l1, l2, weights, gradient, curvature, cost, step = self._start(jobs)
        running, slow = np.flatnonzero(np.abs(step).max(axis=1) > PRECISION), np.zeros(len(jobs), bool)
        for _ in range(max(j.params.max_iter for j in jobs)):
            if not len(running):
                break
            tried, bent = weights[running] + step[running], running[slow[running]]
            loss, slope, curves = self._evaluate(tried, rows[running], slow[running])
            new_cost = loss + (l1[running] * np.abs(tried) + l2[running] / 2 * tried**2).sum(axis=1)
            better = new_cost <= cost[running] + 1e-12
            moved, size = running[better], np.abs(step).max(axis=1)
            weights[moved], gradient[moved], cost[moved] = tried[better], slope[better], new_cost[better]
            taken = np.isin(bent, moved)
            curvature[bent[taken]] = curves[taken]
            step[running[~better]] /= 4
            step[moved] = newton_step(*[v[moved] for v in (weights, gradient, curvature, free, l1, l2)])
            slow = np.abs(step).max(axis=1) > 0.1 * size
            running = running[np.abs(step[running]).max(axis=1) > PRECISION]
        return [self._model(j, weights[i], gradient[i], spread[i]) for i, j in enumerate(jobs)]

    def _evaluate(self, weights: np.ndarray, rows: np.ndarray, bend: np.ndarray) -> tuple[np.ndarray, ...]:
        """Mean loss and gradient of every model, and the second derivatives of those that ``bend`` marks."""
        center, scale, width, growing = self.center, self.scale, weights.shape[1], self.growing
        single = self.n_filters == 1 and not growing

        def part(x: np.ndarray, y: np.ndarray, used: np.ndarray) -> np.ndarray:
            total = 0.0
            if single and not used.all():
                x = x[used[:, 0] == 1]
            for at in range(0, len(x), STRETCH):
                here = slice(at, at + STRETCH)
                z = np.column_stack([np.ones(len(x[here])), (x[here] - center) / scale])
                margin = z @ weights.T
                far = np.exp(-np.abs(margin))
                chance = np.where(margin > 0, 1.0, far) / (1 + far)
                weight = chance[:, bend] * (1 - chance[:, bend])
                if not single:
                    own = used[here] <= rows if growing else used[here][:, rows]
                    margin, far, chance, weight = own * margin, own * far, own * chance, own[:, bend] * weight
                # One logarithm of a product takes far less time than the logarithms of its factors.
                loss = np.log(np.prod(1 + far, axis=0)) + np.maximum(margin, 0).sum(axis=0)
                curves = [((z * w[:, None]).T @ z).ravel() for w in weight.T]
                total = total + np.concatenate([loss, (chance.T @ z).ravel(), *curves])
            return total if len(x) else np.zeros(len(weights) * (1 + width) + bend.sum() * width**2)

        found, k, n = self._summed(part), len(weights), self.n[rows]
        loss, slope, curves = np.split(found, [k, k + k * width])
        # What the labels add to both is the same in every pass, so it is known from the first one.
        return (
            loss / n - (weights * self.with_label[rows]).sum(axis=1),
            slope.reshape(k, width) / n[:, None] - self.with_label[rows],
            curves.reshape(-1, width, width) / n[bend][:, None, None],
        )

    def _model(self, job: FitJob, weights: np.ndarray, gradient: np.ndarray, spread: np.ndarray):
        own = dict(zip(self.features, weights[1:] / self.scale, strict=True))
        intercept = float(weights[0] - (weights[1:] / self.scale) @ self.center)
        slope = np.divide(np.abs(gradient[1:]), spread[1:], out=np.zeros(len(own)), where=spread[1:] > 0)
        model = FittedSubset(tuple(job.features), intercept, tuple(float(own[f]) for f in job.features))
        return model, dict(zip(self.features, slope.tolist(), strict=True))


def newton_step(
    weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, free: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """The change of the free weights that minimises each model's quadratic approximation with its penalty.

    Coordinates take turns, each for all models at once.
    """
    new, slope = weights.copy(), gradient.copy()
    diagonal = np.diagonal(curvature, axis1=1, axis2=2) + l2
    for _ in range(10_000):
        largest = 0.0
        for c in np.flatnonzero(free.any(axis=0)):
            at = np.maximum(diagonal[:, c], 1e-12)
            pull = (at - l2[:, c]) * new[:, c] - slope[:, c]
            best = np.sign(pull) * np.maximum(np.abs(pull) - l1[:, c], 0) / at
            change = np.where(free[:, c], best - new[:, c], 0.0)
            new[:, c] += change
            slope += change[:, None] * curvature[:, c]
            largest = max(largest, np.abs(change).max())
        if largest < PRECISION / 10:
            break
    return new - weights
