"""Exact areas under the curves of many scores of the same rows, all in shared passes.

The curve of a score needs only its distinct values, each with its numbers of rows of
label 1 and 0. A task reduces its rows to these for every score, and equal values of
different tasks meet in a shuffle. So the rows themselves are not sorted or moved.
Where there are many rows, the values are cut into ordered buckets first, and each
bucket is told the counts of all higher ones. The edges come from a sample, but
they only decide where the work is cut. The formulas are in
:mod:`gensel.operators.metrics`.

Scores are columns of a table or those of linear models. The latter are computed in
the tasks from packed rows (:mod:`gensel.operators.packed`), so that only the features
are handed over, once, however many models there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.operators.model import FittedSubset
from gensel.operators.packed import unpacked

#: Numbers that a task gathers before it reduces them to distinct scores.
GATHERED = 8_000_000

#: Counts that one task merges.
MERGED = 4_000_000

#: Rows whose scores place the edges of the buckets.
SAMPLED = 50_000

#: Scores of models that place the edges of their buckets.
PLACED = 500_000


class Scored(NamedTuple):
    """Some rows: whether each has label 1, how often each resample counts it, and its value for every score."""

    positive: np.ndarray
    often: np.ndarray
    values: Sequence[np.ndarray]


class Areas(NamedTuple):
    """Areas of one score; None where the rows lack the labels that an area needs."""

    aupr: float | None
    auroc: float | None


def areas_of_scores(
    rows: DataFrame, scores: Sequence[Column], label: str, n_rows: int, times: Column | None = None, resamples: int = 1
) -> list[list[Areas]]:
    """The areas of each score, one for every resample.

    A row is ignored for the scores that are NULL there, or if its label is NULL.
    ``times`` says how often each resample counts the row, as an array or, much
    faster, as a binary with a byte for each (default: one resample that counts all rows once). ``n_rows`` is the number of rows.
    """
    k = len(scores)
    columns = [F.nanvl(s.cast("double"), F.lit(math.inf)).alias(f"s{i}") for i, s in enumerate(scores)]
    used = rows.where(F.col(label).isNotNull())
    table = used.select(F.col(label).cast("double").alias("y"), *columns, *([times.alias("times")] if times is not None else []))
    buckets = max(1, -(-n_rows * (resamples + 1) // MERGED))
    edges = [np.empty(0)] * k
    if buckets > 1:
        sample = used.sample(min(1.0, SAMPLED / n_rows), seed=1).select(*columns)
        found = sample.approxQuantile(sample.columns, [i / buckets for i in range(1, buckets)], 0.25 / buckets)
        edges = [np.unique(e) for e in found]

    def read(blocks: Iterator[pd.DataFrame]) -> Iterator[Scored]:
        for block in _gathered(blocks, GATHERED // (k + resamples)):
            often = _times(block["times"]) if "times" in block else np.ones((len(block), 1), np.int64)
            yield Scored(block["y"].to_numpy() == 1, often, [block[f"s{i}"].to_numpy() for i in range(k)])

    return _areas(table, read, edges, buckets, resamples)


def areas_of_models(blocks: DataFrame, features: Sequence[str], models: Sequence[FittedSubset], n_rows: int) -> list[Areas]:
    """The areas of each model's margin over packed rows, which hold the label and then ``features``, all known."""
    k, width = len(models), len(features) + 1
    place = {f: i for i, f in enumerate(features, 1)}
    terms = [(m.intercept, [(place[f], w) for f, w in zip(m.features, m.coefficients, strict=True) if w]) for m in models]

    def margins(rows: np.ndarray) -> list[np.ndarray]:
        found = []
        for intercept, weights in terms:
            # Added up feature by feature, so that equal rows tie wherever they stand.
            margin = np.full(rows.shape[1], intercept)
            for at, w in weights:
                margin += rows[at] * w
            found.append(np.where(np.isnan(margin), math.inf, margin))
        return found

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[Scored]:
        held, size = [], 0
        for rows in unpacked(batches, width):
            rows = np.ascontiguousarray(rows.T)
            held.append((rows[0] == 1, margins(rows)))
            size += rows.shape[1]
            if size >= GATHERED // (k + 1):
                yield _joined(held)
                held, size = [], 0
        if held:
            yield _joined(held)

    buckets, edges = max(1, -(-n_rows * 2 // MERGED)), [np.empty(0)] * k
    if buckets > 1:
        step = max(1, n_rows * k // PLACED)

        def some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in unpacked(batches, width):
                yield pd.DataFrame({"s": [np.array(margins(rows[::step].T)).T.tobytes()]})

        sample = np.frombuffer(b"".join(r["s"] for r in blocks.mapInPandas(some, "s binary").collect())).reshape(-1, k)
        if len(sample):
            at = [len(sample) * i // buckets for i in range(1, buckets)]
            edges = [np.unique(one[at]) for one in np.sort(sample, axis=0).T]
    return [one for (one,) in _areas(blocks, read, edges, buckets, 1)]


def _joined(held: Sequence[tuple[np.ndarray, list[np.ndarray]]]) -> Scored:
    positive = np.concatenate([p for p, _ in held])
    return Scored(positive, np.ones((len(positive), 1), np.int64), [np.concatenate(v) for v in zip(*[v for _, v in held], strict=True)])


def _areas(
    table: DataFrame, read: Callable[[Iterator[pd.DataFrame]], Iterator[Scored]], edges: Sequence[np.ndarray], buckets: int, resamples: int
) -> list[list[Areas]]:
    """The areas of the scores that ``read`` finds in the table's rows, cut into buckets at ``edges``."""
    k = len(edges)

    def known(blocks: Iterator[pd.DataFrame]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number, values, counts) of every score in each block; the counts are those of label 1, then of label 0."""
        for positive, often, scores in read(blocks):
            counts = np.hstack([often * positive[:, None], often * ~positive[:, None]])
            for i, values in enumerate(scores):
                there = ~np.isnan(values)
                yield (i, values, counts) if there.all() else (i, values[there], counts[there])

    def total(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, buckets, 2 * resamples), np.int64)
        for i, values, counts in known(blocks):
            bucket = np.searchsorted(edges[i], values, side="right")
            for at, column in enumerate(counts.T):
                sums[i, :, at] += np.bincount(bucket, column, buckets).astype(np.int64)
        i, b, at = np.nonzero(sums)
        yield pd.DataFrame({"score": i, "bucket": b, "at": at, "n": sums[i, b, at]})

    def reduced(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for i, values, counts in known(blocks):
            values, counts = distinct(values, counts)
            small = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
            cells = [(i, b, values[part].tobytes(), small[part].tobytes(), small.dtype.str) for b, part in _cut(values, edges[i])]
            yield pd.DataFrame(cells, columns=["score", "bucket", "values", "counts", "kind"])

    higher = whole = None
    if buckets > 1:
        sums = np.zeros((k, buckets, 2 * resamples), np.int64)
        totals = table.mapInPandas(total, "score int, bucket int, at int, n long").groupBy("score", "bucket", "at").agg(F.sum("n"))
        for i, b, at, n in totals.toLocalIterator():
            sums[i, b, at] = n
        whole = sums.sum(axis=1)
        higher = whole[:, None] - np.cumsum(sums, axis=1)

    def area(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        i, b = key
        values = np.concatenate([np.frombuffer(v) for v in parts["values"]])
        counts = [np.frombuffer(c, t).reshape(-1, 2 * resamples) for c, t in zip(parts["counts"], parts["kind"], strict=True)]
        _, merged = distinct(values, np.concatenate(counts).astype(np.int64))
        own = merged.sum(axis=0)
        pr, roc = curve_areas(merged[::-1], *((own * 0, own) if whole is None else (higher[i, b], whole[i])))
        p, n = own[:resamples], own[resamples:]
        return pd.DataFrame({"score": i, "bucket": b, "at": range(resamples), "p": p, "n": n, "pr": pr, "roc": roc})

    parts = table.mapInPandas(reduced, "score int, bucket int, values binary, counts binary, kind string")
    schema = "score int, bucket int, at int, p long, n long, pr double, roc double"
    found = np.zeros((k, resamples, 4))
    for r in sorted(parts.groupBy("score", "bucket").applyInPandas(area, schema).collect()):
        found[r["score"], r["at"]] += r[3:]
    return [[Areas(float(pr) if p else None, float(roc) if p and n else None) for p, n, pr, roc in one] for one in found]


def distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, with the sums of their rows of counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values)
    values = values[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[starts], np.add.reduceat(counts[order], starts, axis=0, dtype=np.int64)


def curve_areas(counts: np.ndarray, higher: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What a stretch of distinct scores, highest first, adds to the AUPR and AUROC of each resample.

    ``higher`` are the counts of all higher scores and ``whole`` those of all.
    """
    half = counts.shape[1] // 2
    reached = higher + np.cumsum(counts, axis=0)
    p, n, tp, fp = counts[:, :half], counts[:, half:], reached[:, :half], reached[:, half:]
    with np.errstate(invalid="ignore", divide="ignore"):
        # Scores that a resample does not count have no point on its curve.
        precision = tp / (tp + fp)
        before = np.vstack([higher[:half] / (higher[:half] + higher[half:]), precision[:-1]])
    before = np.where(np.isnan(before), precision, before)
    positive, negative = np.maximum(whole[:half], 1), np.maximum(whole[half:], 1)
    pr = np.where(p > 0, p / positive * (precision + before) / 2, 0.0).sum(axis=0)
    return pr, (n / negative * (2 * tp - p) / (2 * positive)).sum(axis=0)


def _times(cells: pd.Series) -> np.ndarray:
    if isinstance(cells.iloc[0], (bytes, bytearray)):
        return np.frombuffer(b"".join(cells), np.uint8).reshape(len(cells), -1).astype(np.int64)
    return np.stack(cells)


def _gathered(blocks: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The same rows in blocks of about ``rows``."""
    held, size = [], 0
    for block in blocks:
        held.append(block)
        size += len(block)
        if size >= rows:
            yield pd.concat(held)
            held, size = [], 0
    if size:
        yield pd.concat(held)


def _cut(values: np.ndarray, edges: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(bucket, its stretch) of ascending values; a bucket ends before its edge."""
    ends = [0, *np.searchsorted(values, edges), len(values)]
    for b in range(len(ends) - 1):
        if ends[b] < ends[b + 1]:
            yield b, slice(ends[b], ends[b + 1])
