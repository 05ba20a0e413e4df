"""Where jobs keep intermediate and output tables.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``, so that tables written by one stage can be read by
every executor and survive the loss of any of them.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When the session names none, a fresh folder in the warehouse, which all
    executors share, is set as the checkpoint folder, so later stages agree.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_gensel-work-{uuid.uuid4().hex}"
    log.warning("spark.checkpoint.dir is not set; using %s", root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return "/".join([work_root(spark), "gensel", *[p.strip("/") for p in parts]])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def complete_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers n of the folders ``<path>/n=<n>`` whose write finished, ascending; none if the path is missing.

    A write that Spark finishes leaves a ``_SUCCESS`` file. So a folder without one
    belongs to a write that still runs or was stopped.
    """
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    names = [f.getPath().getName() for f in found]
    return sorted(int(n[2:]) for n in names if n.startswith("n=") and path_exists(spark, f"{path}/{n}/_SUCCESS"))


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
