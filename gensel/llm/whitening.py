"""Whitens vectors: centred, turned to their principal directions, each scaled to variance one.

The directions come from a shifted Cholesky QR decomposition of the centred
rows. Each pass over the data sums the Gram matrix of the rows as far as they
are orthogonalised, and its triangular factor orthogonalises them further. The
product of the factors is the R of the whole table, small whatever the number
of rows; its singular values and vectors give the variances and directions. The
shift keeps the first factor defined however close columns are to depending on
each other; the later passes take its trace out of R.

Entries are rounded down to multiples of 1 / ``scale`` and kept as integers, and
equal vectors are fitted once, so masses of copies don't turn the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensel.llm.common import stored

#: Rows multiplied at a time.
BLOCK = 4096


class Whitening(NamedTuple):
    """``sums`` has the exact sum of each entry over ``n`` distinct vectors; ``directions`` has one column a component."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float

    def components(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.sums, self.n) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums of (n * x - sums) ** 2, however large."""
        far = self.n * x.astype(float) - np.array(self.sums, float)
        if (far**2).sum(axis=1).max(initial=0) < 2**62 and self.n * np.abs(x).max(initial=0) < 2**62:
            return ((self.n * x - np.array(self.sums, np.int64)) ** 2).sum(axis=1).tolist()
        return [sum((self.n * int(v) - s) ** 2 for v, s in zip(row, self.sums, strict=True)) for row in x]


def centred(x: np.ndarray, sums: list[int], n: int) -> np.ndarray:
    """The rows less the mean, whose whole part is taken off before anything is rounded."""
    whole = [s // n for s in sums]
    return (x - np.array(whole)) - np.array([(s - n * w) / n for s, w in zip(sums, whole, strict=True)])


def with_integers(table: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """The rows with a usable vector, and ``_x``: its entries times ``scale``, rounded down.

    A vector is usable if it is not null and holds no null, infinite or NaN
    entry. If lengths differ, those of the commonest length are usable (of two
    equally common ones, the longer); empty vectors are not.
    """
    entry = lambda c: c.cast("double")
    finite = lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf"))
    rows = table.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, finite))
    lengths = rows.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size(vector) == (lengths["d"] if lengths else 0))
    return rows.withColumn("_x", F.transform(vector, lambda c: F.floor(entry(c) * scale)))


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of ``part(x)``, a matrix of ``width`` columns, over blocks of the column ``x``.

    Every task sends one small matrix; its cells are added up on the executors.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                one = part(np.stack(batch["x"].iloc[at : at + BLOCK].to_numpy()))
                total = one if total is None else total + one
        if total is not None:
            yield pd.DataFrame({"cells": [total.ravel()]})

    cells = rows.mapInPandas(add, "cells array<double>").select(F.posexplode("cells").alias("at", "cell"))
    found = {r["at"]: r["cell"] for r in cells.groupBy("at").agg(F.sum("cell").alias("cell")).collect()}
    return np.array([found[n] for n in range(len(found))]).reshape(-1, width)


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The triangular factor of ``gram`` with the least shift, from ``shift`` on, that has one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(rows: DataFrame, components: int = 4, passes: int = 3) -> Whitening | None:
    """Fits on the distinct arrays ``_x`` of ``rows``; None if there is none.

    A direction in which the vectors don't vary is no component, so there may
    be fewer than asked for.
    """
    fit = stored(rows.groupBy(F.col("_x").alias("x")).agg(F.lit(0).alias("_")).select("x"), "distinct-vectors")
    exact = fit.select(F.posexplode("x").alias("at", "v")).groupBy("at")
    exact = exact.agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()
    if not exact:
        return None
    n, sums, d = exact[0]["n"], [int(r["s"]) for r in exact], len(exact)
    r, unit = np.eye(d), np.finfo(float).eps / 2
    for turn in range(passes):
        back = np.linalg.inv(r)

        def gram(x: np.ndarray, back: np.ndarray = back) -> np.ndarray:
            q = centred(x, sums, n) @ back
            return q.T @ q

        g = _summed(fit, gram, d)
        # The shift proven for n rows of d columns; afterwards only what rounding may cost dependent columns.
        shift = unit * (11 * d * (n + d + 1) if turn == 0 else d)
        r = _factor(g, shift * (np.linalg.norm(g, 2) or 1)) @ r
    _, spread, directions = np.linalg.svd(r)
    variances = spread**2 / n
    used = min(components, int((spread > spread[0] * 1e-7).sum()) if n > 1 and variances[0] > 1e-9 else 0)
    model = Whitening(n, sums, directions[:used].T, variances[:used], variances[:used] / variances.sum(), 0.0)
    if not used:
        return model

    def covariance(x: np.ndarray) -> np.ndarray:
        w = model.components(x)
        return w.T @ w / n

    error = np.abs(_summed(fit, covariance, used) - np.eye(used)).max()
    return model._replace(identity_error=float(error))


def whiten(table: DataFrame, key: str = "vec_id", vector: str = "embedding", **settings) -> DataFrame:
    """One row for each usable vector (see :func:`with_integers`) and component, numbered from 1.

    Returns ``key, component, n, deviation, whitened, explained,
    identity_error``: the number of distinct vectors, the exact sum of (n * x -
    sums) ** 2 as a decimal, the vector's place along the component in standard
    deviations, the share of all variance that the component has, and how far
    the whitened covariance is from the identity. Repeated rows and rows without
    a key are whitened like any other; other columns are left out.
    """
    rows = with_integers(table.select(F.col(key).alias("_key"), F.col(vector).alias("_vector")), "_vector")
    rows = stored(rows.select("_key", "_x"), "integer-vectors")
    model = fit_whitening(rows, **settings)
    k = len(model.variances) if model else 0

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = np.stack(batch["_x"].to_numpy())
            yield pd.DataFrame(
                {
                    "_key": batch["_key"].repeat(k).array,
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "deviation": np.repeat([str(v) for v in model.deviations(x)], k),
                    "whitened": model.components(x).ravel(),
                    "explained": np.tile(model.explained, len(x)),
                }
            )

    kind = rows.schema["_key"].dataType.simpleString()
    schema = f"_key {kind}, component int, deviation string, whitened double, explained double"
    return rows.mapInPandas(score, schema).select(
        F.col("_key").alias(key),
        "component",
        F.lit(model.n if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        "explained",
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )
