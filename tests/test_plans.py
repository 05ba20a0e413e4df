"""Plan properties: example preparation stays JVM-side with one scan, and the split ignores partitioning."""

import numpy as np
from pyspark.sql import functions as F

from gensel.operators.examples import with_split
from gensel.operators.packed import pack, unpacked
from gensel.plans.common import examples


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_examples_plan_has_one_scan_and_no_python(spark, data_root):
    ex, _ = examples(spark, f"{data_root}/sf0.001")
    plan = plan_text(with_split(ex))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    ex, _ = examples(spark, f"{data_root}/sf0.001")
    plan = plan_text(ex.select("feed", "label"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "received_at" not in scan and "line_no" not in scan


def test_split_is_unchanged_by_repartitioning(spark, data_root):
    ex, _ = examples(spark, f"{data_root}/sf0.001")
    a = with_split(ex).select("feed", "line_no", "slot", "train")
    b = with_split(ex.repartition(7, F.rand(3))).select("feed", "line_no", "slot", "train")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_line_is_not_split_for_every_feature(spark, data_root):
    ex, _ = examples(spark, f"{data_root}/sf0.001")
    filters = [line for line in plan_text(ex).splitlines() if "Filter CASE" in line]
    assert filters and all(line.count("split(line") <= 1 for line in filters)


def test_packed_rows_are_handed_over_as_one_array(spark):
    rows = spark.createDataFrame([(1.0, True, 7), (0.5, False, None)], "y double, used boolean, x long").coalesce(1)
    blocks = pack(rows)
    assert "array(" in plan_text(blocks)
    found = np.concatenate(list(unpacked([blocks.toPandas()], 3)))
    blocks.unpersist()
    assert np.array_equal(found, [[1.0, 1.0, 7.0], [0.5, 0.0, np.nan]], equal_nan=True)
