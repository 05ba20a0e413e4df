"""The search history table: collapsing logged scores, writing, old text logs.

History rows are keyed by (run_id, generation, candidate). Retried or
restarted writes log a key more than once; the row with the latest
``logged_at`` wins, then the highest fitness (NULL lowest), then the
lexicographically smallest mask.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from gensel.functions import columns as C

HISTORY_KEY = ["run_id", "generation", "candidate"]
HISTORY_COLUMNS = ["run_id", "generation", "candidate", "mask", "n_selected", "fitness", "logged_at"]


def collapse_history(scores: DataFrame) -> DataFrame:
    """One row per key, chosen by the rule above, with ``n_selected`` added.

    A ``max(struct(...))`` aggregate picks the winner, so Spark combines
    copies map-side before the shuffle and a key logged many times never
    gathers all its copies in one task.
    """
    winner = F.max(
        F.struct(
            F.col("logged_at").alias("logged_at"),
            F.col("fitness").alias("fitness"),
            C.mask_order_key(F.col("mask")).alias("mask_key"),
            F.col("mask").alias("mask"),
        )
    )
    agg = scores.groupBy(*HISTORY_KEY).agg(winner.alias("w"))
    return agg.select(
        "run_id",
        "generation",
        "candidate",
        F.col("w.mask").alias("mask"),
        C.count_ones(F.col("w.mask")).alias("n_selected"),
        F.col("w.fitness").alias("fitness"),
        F.col("w.logged_at").alias("logged_at"),
    )


def merge_into_history(new_scores: DataFrame, history_path: str, spark, staging_path: str) -> DataFrame:
    """Merges newly logged scores into a history table partitioned by run_id.

    Only the run partitions present in the new rows are rewritten. Their new
    state (existing rows plus the new ones, collapsed) is first written whole
    to ``staging_path``; then it replaces those partitions (dynamic partition
    overwrite) and a ``_COPIED`` marker records that the load finished. If an
    earlier load stopped during its copy, its complete stage lacks the marker:
    that copy is finished first, then the new rows are merged. Since collapsing
    is idempotent, loading the same input again leaves the table unchanged.
    """
    from gensel import storage

    def copy() -> None:
        copy_stage(spark, staging_path, history_path)
        storage.touch(spark, f"{staging_path}/_COPIED")

    if storage.path_exists(spark, f"{staging_path}/_SUCCESS") and not storage.path_exists(
        spark, f"{staging_path}/_COPIED"
    ):
        copy()
    stage_merge(new_scores, history_path, staging_path)
    copy()
    return spark.read.parquet(history_path).select(*HISTORY_COLUMNS)


def stage_merge(new_scores: DataFrame, history_path: str, staging_path: str) -> None:
    """Writes the new state of every run in ``new_scores``: its existing rows and the new ones, collapsed."""
    from gensel import storage

    spark = new_scores.sparkSession
    logged = ["run_id", "generation", "candidate", "mask", "fitness", "logged_at"]
    incoming = new_scores.select(*logged)
    if storage.path_exists(spark, history_path):
        runs = incoming.select("run_id").distinct()
        existing = spark.read.parquet(history_path).join(runs, "run_id", "left_semi").select(*logged)
        incoming = existing.unionByName(incoming)
    collapse_history(incoming).write.mode("overwrite").parquet(staging_path)


def copy_stage(spark, staging_path: str, history_path: str) -> None:
    """Replaces the staged runs' partitions; each run's rows are dealt to few tasks, which keeps its files few."""
    staged = spark.read.parquet(staging_path).select(*HISTORY_COLUMNS).repartition("run_id")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
        history_path
    )


# -- old text logs -------------------------------------------------------------

_HEADER = r"(?i)\Ageneration ([0-9]+):\z"
_CANDIDATE = r"\A\[([01](, [01])*)\] ---> ([0-9]+(\.[0-9]+)?)\z"
_LOG_POPULATION = r"log_ga_([0-9]+)_([0-9]+)_([0-9]+)\.txt$"
_BLOCK = 4096  # lines per block when matching lines to the header above them


def _classified_log_lines(lines: DataFrame) -> DataFrame:
    clean = F.trim(F.regexp_replace(F.col("line"), r"\r\z", ""), F.lit(" "))
    df = lines.select("log_name", "line_no", clean.alias("text"))
    return df.select(
        "log_name",
        "line_no",
        "text",
        F.when(F.col("text").rlike(_HEADER), F.regexp_extract("text", _HEADER, 1).try_cast("int")).alias("header_n"),
        F.col("text").rlike(_CANDIDATE).alias("is_candidate"),
    )


def parse_search_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parses old text logs into (history rows, quarantined lines).

    Headers are few (one per generation), so only they go through a per-log
    window, which numbers segments (a header with n = 1 starts a rerun) and
    gives each header the line where the next one starts (the last header
    owns the rest of its log). Other lines are matched to their header with an
    equi-join on (log, block of line numbers) plus a range condition; each
    header is copied to every block its range spans, so even one very long
    log is spread over many tasks.
    """
    df = _classified_log_lines(lines)
    log_end = df.groupBy("log_name").agg((F.max("line_no") + 1).alias("end_line"))
    w = Window.partitionBy("log_name").orderBy("h_line")
    headers = (
        df.where(F.col("header_n").isNotNull())
        .select("log_name", F.col("line_no").alias("h_line"), F.col("header_n").alias("generation"))
        .join(log_end, "log_name")
        .select(
            "log_name",
            "h_line",
            "generation",
            F.sum((F.col("generation") == 1).cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("segment"),
            F.coalesce(F.lead("h_line").over(w), F.col("end_line")).alias("next_line"),
        )
    )
    spans = headers.select(
        "*",
        F.explode(F.sequence(F.floor(F.col("h_line") / _BLOCK), F.floor((F.col("next_line") - 1) / _BLOCK))).alias("block"),
    )
    others = df.where(F.col("header_n").isNull() & (F.col("text") != "")).select(
        "log_name", "line_no", "text", "is_candidate", F.floor(F.col("line_no") / _BLOCK).alias("block")
    )
    owned = others.join(
        spans,
        on=[
            others.log_name == spans.log_name,
            others.block == spans.block,
            others.line_no > spans.h_line,
            others.line_no < spans.next_line,
        ],
        how="inner",
    ).select(others.log_name, others.line_no, others.text, others.is_candidate, spans.h_line, spans.generation, spans.segment)

    gw = Window.partitionBy("log_name", "h_line")
    population = F.regexp_extract("log_name", _LOG_POPULATION, 1)
    parsed = owned.where("is_candidate").select(
        "log_name",
        F.col("segment").cast("int"),
        F.col("generation").cast("int"),
        (F.row_number().over(gw.orderBy("line_no")) - 1).cast("int").alias("candidate"),
        F.transform(F.split(F.regexp_extract("text", _CANDIDATE, 1), ", "), lambda b: b.cast("int")).alias("mask"),
        F.regexp_extract("text", _CANDIDATE, 3).cast("double").alias("fitness"),
        F.count(F.lit(1)).over(gw).alias("_n"),
        F.when(population != "", population.cast("long")).alias("_population"),
    )
    history = parsed.select(
        "log_name",
        "segment",
        "generation",
        "candidate",
        "mask",
        "fitness",
        F.coalesce(F.col("_n") == F.col("_population"), F.lit(False)).alias("complete"),
    )
    bad_owned = owned.where(~F.col("is_candidate")).select("log_name", "line_no")
    orphans = others.join(owned.select("log_name", "line_no"), ["log_name", "line_no"], "left_anti").select(
        "log_name", "line_no"
    )
    quarantine = bad_owned.unionByName(orphans).join(lines.select("log_name", "line_no", "line"), ["log_name", "line_no"])
    return history, quarantine


def shortest_double_text(x: float) -> str:
    """Shortest positional decimal text that reads back as the same double."""
    return np.format_float_positional(x, unique=True, trim="0")


@pandas_udf(T.StringType())
def fitness_text(v: pd.Series) -> pd.Series:
    """Fitness as log text: shortest round-trip decimal, or 'null'."""
    return v.map(lambda x: "null" if pd.isna(x) else shortest_double_text(float(x)))


def export_history_log(history: DataFrame) -> DataFrame:
    """Text log lines of each run: (run_id, line_no, line).

    Per generation: a 'GENERATION <g>:' header, one '[bits] ---> fitness' line
    per candidate, then an empty line. Line numbers are derived from counts per
    generation (a small per-run table of cumulative offsets), so the history
    rows themselves never pass through a per-run window.
    """
    per_gen = history.groupBy("run_id", "generation").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("run_id").orderBy("generation").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_gen.select(
        "run_id", "generation", "n", F.coalesce(F.sum(F.col("n") + 2).over(w), F.lit(0)).alias("start")
    )
    cand_rank = F.row_number().over(Window.partitionBy("run_id", "generation").orderBy("candidate"))
    body = (
        history.select("run_id", "generation", "candidate", "mask", "fitness", cand_rank.alias("k"))
        .join(offsets, ["run_id", "generation"])
        .select(
            "run_id",
            (F.col("start") + 1 + F.col("k")).alias("line_no"),
            F.concat(
                F.lit("["), F.array_join(F.transform("mask", lambda b: b.cast("string")), ", "), F.lit("] ---> "),
                fitness_text(F.col("fitness")),
            ).alias("line"),
        )
    )
    headers = offsets.select(
        "run_id", (F.col("start") + 1).alias("line_no"), F.concat(F.lit("GENERATION "), F.col("generation").cast("string"), F.lit(":")).alias("line")
    )
    blanks = offsets.select("run_id", (F.col("start") + F.col("n") + 2).alias("line_no"), F.lit("").alias("line"))
    return headers.unionByName(body).unionByName(blanks).select("run_id", F.col("line_no").cast("long"), "line")


def write_history_logs(log_lines: DataFrame, path: str) -> None:
    """Writes one text file per run under ``path/run_id=<id>/``, lines in order."""
    (
        log_lines.repartition("run_id")
        .sortWithinPartitions("run_id", "line_no")
        .select("run_id", "line")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .text(path)
    )
