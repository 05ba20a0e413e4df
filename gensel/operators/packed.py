"""Rows of numbers packed into blocks, for work that reads the same rows many times.

Handing rows to Python column by column takes far longer than most sums over them. So
each row is handed over as one array, once. A block holds many rows in the smallest
number type that is exact for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack(rows: DataFrame) -> DataFrame:
    """The rows of a table of doubles as blocks, kept in memory until the caller unpersists them; NULL becomes NaN."""
    numbers = [F.coalesce(rows[c].cast("double"), F.lit(math.nan)) for c in rows.columns]
    arrays = rows.select(F.array(*numbers).alias("row"))
    return arrays.mapInArrow(_packed, "kind string, cells binary").persist(StorageLevel.MEMORY_AND_DISK)


def unpacked(batches: Iterator[pd.DataFrame], width: int) -> Iterator[np.ndarray]:
    """The rows of each block, ``width`` doubles each."""
    for batch in batches:
        for kind, cells in zip(batch["kind"], batch["cells"], strict=True):
            yield np.frombuffer(cells, kind).reshape(-1, width).astype(np.float64)


def any_unknown(blocks: DataFrame) -> bool:
    """Whether a packed number is NaN, which stands for NULL too."""

    def unknown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [bool(np.isnan(rows).any()) for rows in unpacked(batches, 1)]
        yield pd.DataFrame({"unknown": [any(found)]})

    return bool(blocks.mapInPandas(unknown, "unknown boolean").agg(F.bool_or("unknown")).first()[0])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one block of the smallest number type that holds all its values exactly."""
    for batch in batches:
        values = batch.column(0).flatten().to_numpy()
        for kind in (np.int8, np.int16, np.int32, np.float32, np.float64):
            with np.errstate(invalid="ignore", over="ignore"):
                cells = values.astype(kind)
            if np.array_equal(cells, values):
                break
        yield pa.RecordBatch.from_pydict({"kind": [cells.dtype.str], "cells": [cells.tobytes()]})
