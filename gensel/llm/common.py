"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.storage import work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def ascii_lower(column: Column) -> Column:
    """Lower-cases A-Z only, so that no other letter changes its length."""
    return F.translate(column, UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """The maximal runs without a space or one of the control characters 9 to 13; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", " " * 5)
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh table in the session's shared work folder and read back.

    This cuts the lineage: a lost executor costs no more than the reading task.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
