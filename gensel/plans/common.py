"""Table access shared by the jobs in :mod:`gensel.plans`.

Every job takes ``(spark, base_dir)``: the folder holding one Parquet table
per name (``<base_dir>/<name>.parquet``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gensel import storage
from gensel.operators.examples import build_labelled_examples
from gensel.sources.roster import FeatureCatalog, parse_roster

DEFAULT_SUBSET = ("Marking", "Finishing")
DEFAULT_SCORE_FEATURE = "Finishing"


def dataset_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Output folder of a job for one input data set, below the session's work root.

    Keyed by a hash of the input folder, so tables built from different data
    sets never mix, while a rerun on the same data rewrites the same place.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return storage.work_path(spark, tag, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, base_dir: str) -> FeatureCatalog:
    return FeatureCatalog.from_table(read_table(spark, base_dir, "feature_catalog"))


def roster(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, FeatureCatalog]:
    """(typed valid records, quarantine, catalogue) of the ``roster_lines`` table."""
    cat = catalog(spark, base_dir)
    typed, quarantine = parse_roster(read_table(spark, base_dir, "roster_lines"), cat)
    return typed, quarantine, cat


def examples(spark: SparkSession, base_dir: str, compat: bool = False, keep=()) -> tuple[DataFrame, FeatureCatalog]:
    typed, _, cat = roster(spark, base_dir)
    return build_labelled_examples(typed, cat, compat=compat, keep=keep), cat
