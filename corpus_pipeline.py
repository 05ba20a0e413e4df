"""Prepares a training corpus: filter, de-duplicate, redact, mix and pack.

Each stage takes ``(spark, docs, base_dir)``. Its result is written as a table
and read back as the next stage's ``docs``, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gensel.llm import jobs
from gensel.llm.common import stored

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("personal_data", jobs.redact_personal_data),
    ("source_mixing", jobs.mix_documents),
    ("packing", jobs.pack_mixed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``base_dir``."""
    docs = jobs.table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
