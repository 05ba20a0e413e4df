"""Jobs over the search history: loading, reports and the old text logs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gensel.operators import history_reports as H
from gensel.plans.common import dataset_path, read_table
from gensel.sources import history as S
from gensel.sources.history_states import HistoryStates


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.collapse_history(read_table(spark, base_dir, "candidate_scores"))


def append_search_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merges the logged candidate scores into the history table (idempotent)."""
    history_path = dataset_path(spark, base_dir, "search_history")
    staging_path = dataset_path(spark, base_dir, "search_history_staging")
    return S.merge_into_history(read_table(spark, base_dir, "candidate_scores"), history_path, spark, staging_path)


def generation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidates, scored candidates, and total, mean, best and worst fitness per generation of every run."""
    return H.generation_summary(_history(spark, base_dir))


def rank_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-selection weight of each scored candidate (1 = worst, ties ranked by candidate) and its chance of being drawn as a parent."""
    return H.rank_candidates(_history(spark, base_dir))


def share_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitness-share selection weight floor(fitness / total * n) of each scored candidate; NULL when the total is 0."""
    return H.share_weights(_history(spark, base_dir))


def best_candidate_per_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best subset of each run (highest fitness, then fewest features, earliest), with its slots and feature names."""
    return H.best_per_run(_history(spark, base_dir), read_table(spark, base_dir, "feature_catalog"))


def fitness_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best and mean fitness per generation, the best so far, record generations and generations since the last record."""
    return H.fitness_progress(_history(spark, base_dir))


def mask_diversity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct masks, mean pairwise Hamming distance and mean subset size per generation, to see convergence."""
    return H.mask_diversity(_history(spark, base_dir), read_table(spark, base_dir, "search_runs"))


def feature_inclusion_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of a run's candidates, and of its last generation, that select each feature slot."""
    return H.feature_inclusion_frequency(
        _history(spark, base_dir), read_table(spark, base_dir, "search_runs"), read_table(spark, base_dir, "feature_catalog")
    )


def repeated_mask_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fits a run repeated for masks it had already scored, and masks whose repeated scores disagree."""
    return H.repeated_mask_reuse(_history(spark, base_dir))


def tied_generations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generations whose scored candidates all tie, the sign that the penalty left only the intercept."""
    return H.tied_generations(_history(spark, base_dir))


def run_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: logged and repeated rows, failed fits, complete generations, status and the generation a restart begins at."""
    scores = read_table(spark, base_dir, "candidate_scores")
    return H.run_status_report(read_table(spark, base_dir, "search_runs"), scores, S.collapse_history(scores))


def settings_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best fitness reached per combination of population, generations, mutation rate and selection rule."""
    best = H.best_per_run(_history(spark, base_dir), read_table(spark, base_dir, "feature_catalog"))
    return H.settings_comparison(read_table(spark, base_dir, "search_runs"), best)


def approx_fitness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each run's fitness, from mergeable quantile sketches."""
    return H.approx_fitness_quantiles(_history(spark, base_dir))


def parse_search_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parses the old text logs; writes the history rows and the quarantine."""
    history, quarantine = S.parse_search_logs(read_table(spark, base_dir, "search_log_lines"))
    out = dataset_path(spark, base_dir, "log_history")
    history.write.mode("overwrite").parquet(out)
    quarantine.write.mode("overwrite").parquet(dataset_path(spark, base_dir, "log_quarantine"))
    return spark.read.parquet(out)


def log_generation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and mean fitness per generation of the runs in the old text logs."""
    history, _ = S.parse_search_logs(read_table(spark, base_dir, "search_log_lines"))
    return history.groupBy("log_name", "segment", "generation").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.sum("fitness").alias("total_fitness"),
        F.avg("fitness").alias("mean_fitness"),
        F.first("complete").alias("complete"),
    )


def export_history_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's history as old-format log lines; also writes one text file per run."""
    table = dataset_path(spark, base_dir, "history_log_lines")
    S.export_history_log(_history(spark, base_dir)).write.mode("overwrite").parquet(table)
    lines = spark.read.parquet(table)
    S.write_history_logs(lines, dataset_path(spark, base_dir, "history_logs"))
    return lines


def best_subset_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each feature is in the best subset of a run, across all runs."""
    catalog_df = read_table(spark, base_dir, "feature_catalog")
    best = H.best_per_run(_history(spark, base_dir), catalog_df)
    return H.best_subset_stability(best, catalog_df)


def search_cost_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model fits, memo hits and wall time of every generation, to size searches before launching them."""
    runs, times = (read_table(spark, base_dir, name) for name in ("search_runs", "generation_times"))
    return H.search_cost(_history(spark, base_dir), runs, times)


def history_at_month_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run as the history stood after each monthly load of logged scores.

    The months are loaded in order into a history that keeps all its states, which
    stay readable by month.
    """
    scores = read_table(spark, base_dir, "candidate_scores")
    number = (F.year("logged_at") * 100 + F.month("logged_at")).alias("n")
    states = HistoryStates(spark, dataset_path(spark, base_dir, f"history_states/{uuid.uuid4().hex}"))
    months = [r["n"] for r in scores.select(number).distinct().orderBy("n").collect()]
    for n in months:
        states.load(scores.where(number == n), n)
    if not months:
        return spark.createDataFrame([], "month date, run_id bigint, n_candidates bigint, n_new bigint, best_fitness double")
    counts = states.all_states().groupBy("n", "run_id").agg(
        F.count("*").alias("n_candidates"), F.count_if(number == F.col("n")).alias("n_new"), F.max("fitness").alias("best_fitness")
    )
    # A run's state after a load holds until the next load that brings the run rows.
    following = F.lead("n").over(Window.partitionBy("run_id").orderBy("n"))
    lasting = F.filter(F.array(*map(F.lit, months)), lambda m: (m >= F.col("n")) & (F.isnull("next") | (m < F.col("next"))))
    held = counts.withColumn("next", following).withColumn("m", F.explode(lasting))
    return held.select(
        F.make_date(F.floor(F.col("m") / 100).cast("int"), F.col("m") % 100, F.lit(1)).alias("month"),
        "run_id",
        "n_candidates",
        F.when(F.col("m") == F.col("n"), F.col("n_new")).otherwise(0).alias("n_new"),
        "best_fitness",
    )
