"""The search history with all its older states: each load adds files and changes none.

A load writes the new state of the runs that it brings rows for, under a number of
its own; other runs stay where their last load put them. So the state after a load
is, for every run, the latest of its states up to that load. Readers of an older
state are never disturbed, and a load that is stopped leaves nothing that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gensel import storage
from gensel.sources.history import HISTORY_COLUMNS, collapse_history

_LOGGED = ["run_id", "generation", "candidate", "mask", "fitness", "logged_at"]


class HistoryStates:
    """Loads below ``path``, which are numbered in ascending order, such as 202501 for January 2025."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def loads(self) -> list[int]:
        """Numbers of the finished loads."""
        return storage.complete_versions(self.spark, self.path)

    def load(self, scores: DataFrame, number: int) -> None:
        """Merges newly logged scores, collapsing repeated rows, and finishes as load ``number``.

        A stopped load is simply repeated. A finished one cannot be, since later
        states may rest on it.
        """
        done = self.loads()
        if done and number <= done[-1]:
            raise ValueError(f"load {done[-1]} is finished already, so load {number} cannot be added")
        rows = scores.select(*_LOGGED)
        if done:
            runs = rows.select("run_id").distinct()
            rows = self.state().join(runs, "run_id", "left_semi").select(*_LOGGED).unionByName(rows)
        collapse_history(rows).write.mode("overwrite").parquet(f"{self.path}/n={number}")

    def all_states(self, until: int | None = None) -> DataFrame:
        """Every run's rows after each load that brought it rows; ``n`` is the load."""
        numbers = [n for n in self.loads() if until is None or n <= until]
        if not numbers:
            raise ValueError(f"no load up to {until} is finished in {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(*[f"{self.path}/n={n}" for n in numbers])

    def state(self, until: int | None = None) -> DataFrame:
        """The whole history as it stood after load ``until`` (default: the last)."""
        rows = self.all_states(until)
        last = rows.groupBy("run_id").agg(F.max("n").alias("n"))
        return rows.join(last, ["run_id", "n"]).select(*HISTORY_COLUMNS)
