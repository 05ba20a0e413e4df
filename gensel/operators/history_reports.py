"""Reports over the collapsed search history (one row per run, generation, candidate).

Windows here are partitioned by (run, generation), whose size is bounded by
the population, or run over small per-generation aggregates; no report sorts
a whole run's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensel.functions import columns as C
from gensel.sources.roster import FeatureCatalog

GEN = ["run_id", "generation"]


def generation_summary(history: DataFrame) -> DataFrame:
    """Count, scored count, total, mean, max and min fitness per generation."""
    return history.groupBy(*GEN).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.count("fitness").alias("n_scored"),
        F.sum("fitness").alias("total_fitness"),
        F.avg("fitness").alias("mean_fitness"),
        F.max("fitness").alias("max_fitness"),
        F.min("fitness").alias("min_fitness"),
    )


def rank_candidates(history: DataFrame) -> DataFrame:
    """Rank-selection weight and draw probability of each scored candidate.

    Ascending fitness, then candidate: the best gets rank n, and among equal
    fitness the later candidate ranks higher. probability = rank / (n(n+1)/2).
    """
    scored = history.where(F.col("fitness").isNotNull())
    w = Window.partitionBy(*GEN)
    ranked = scored.select(
        *GEN,
        "candidate",
        "fitness",
        F.row_number().over(w.orderBy("fitness", "candidate")).cast("int").alias("rank"),
        F.count(F.lit(1)).over(w).alias("_n"),
    )
    return ranked.select(
        *GEN, "candidate", "fitness", "rank", (F.col("rank") / (F.col("_n") * (F.col("_n") + 1) / 2)).alias("probability")
    )


def share_weights(history: DataFrame) -> DataFrame:
    """Fitness-share weights floor(fitness / total * n); NULL when the total is 0."""
    scored = history.where(F.col("fitness").isNotNull())
    w = Window.partitionBy(*GEN)
    df = scored.select(*GEN, "candidate", "fitness", F.sum("fitness").over(w).alias("_total"), F.count(F.lit(1)).over(w).alias("_n"))
    weight = F.when(F.col("_total") != 0, F.floor(F.col("fitness") / F.col("_total") * F.col("_n")))
    return df.select(*GEN, "candidate", "fitness", weight.cast("int").alias("weight"))


def best_per_run(history: DataFrame, catalog: DataFrame, larger_is_better: bool = True) -> DataFrame:
    """The best scored row of each run, with its selected slots and their names.

    Highest fitness (lowest when smaller is better), then fewest ones, then
    earliest generation, then lowest candidate. The winner is picked with a
    ``max(struct)`` aggregate, combined map-side.
    """
    scored = history.where(F.col("fitness").isNotNull())
    fit_key = F.col("fitness") if larger_is_better else -F.col("fitness")
    pick = F.max(
        F.struct(
            fit_key.alias("k1"),
            (-F.col("n_selected")).alias("k2"),
            (-F.col("generation")).alias("k3"),
            (-F.col("candidate")).alias("k4"),
            F.col("generation").alias("generation"),
            F.col("candidate").alias("candidate"),
            F.col("mask").alias("mask"),
            F.col("fitness").alias("fitness"),
            F.col("n_selected").alias("n_selected"),
        )
    )
    best = scored.groupBy("run_id").agg(pick.alias("b")).select(
        "run_id", "b.generation", "b.candidate", "b.mask", "b.fitness", "b.n_selected"
    )
    names = F.array(*[F.lit(n).cast("string") for n in FeatureCatalog.from_table(catalog).names])
    slots = C.selected_slots(F.col("mask"))
    return best.select(
        "run_id",
        "generation",
        "candidate",
        "mask",
        "fitness",
        "n_selected",
        slots.alias("selected_slots"),
        F.transform(slots, lambda s: F.get(names, s)).alias("features"),
    )


def fitness_progress(history: DataFrame) -> DataFrame:
    """Best and mean fitness per generation, best so far, records and the wait since one."""
    per = history.where(F.col("fitness").isNotNull()).groupBy(*GEN).agg(
        F.max("fitness").alias("gen_best"), F.avg("fitness").alias("gen_mean")
    )
    w = Window.partitionBy("run_id").orderBy("generation")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = per.select(
        *GEN,
        "gen_best",
        "gen_mean",
        F.max("gen_best").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best_so_far"),
        F.max("gen_best").over(before).alias("_prev_best"),
    ).withColumn("improved", F.col("_prev_best").isNull() | (F.col("gen_best") > F.col("_prev_best")))
    last_improved = F.max(F.when(F.col("improved"), F.col("generation"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return df.select(
        *GEN, "gen_best", "gen_mean", "best_so_far", "improved", (F.col("generation") - last_improved).cast("int").alias("since_improvement")
    )


def kept_by_length(history: DataFrame, runs: DataFrame) -> DataFrame:
    """History rows whose mask length equals the run's ``n_features``."""
    lengths = runs.select("run_id", "n_features")
    return history.join(lengths, "run_id").where(F.size("mask") == F.col("n_features"))


def mask_diversity(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct masks, mean pairwise Hamming distance and mean ones per generation.

    The mean over unordered pairs is computed from per-position counts: with c
    ones among m masks at a position, c * (m - c) pairs differ there. No pairs
    are materialised.
    """
    kept = kept_by_length(history, runs)
    per_gen = kept.groupBy(*GEN).agg(
        F.count(F.lit(1)).alias("n_masks"),
        F.count_distinct("mask").alias("n_distinct"),
        F.avg(C.count_ones(F.col("mask"))).alias("mean_ones"),
    )
    pos = kept.select(*GEN, F.posexplode("mask").alias("pos", "bit")).groupBy(*GEN, "pos").agg(
        F.sum((F.col("bit") == 1).cast("long")).alias("c"), F.count(F.lit(1)).alias("m")
    )
    diff = pos.groupBy(*GEN).agg(F.sum(F.col("c") * (F.col("m") - F.col("c"))).alias("diff_pairs"))
    out = per_gen.join(diff, GEN, "left")
    pairs = F.col("n_masks") * (F.col("n_masks") - 1) / 2
    return out.select(
        *GEN,
        "n_masks",
        "n_distinct",
        F.when(F.col("n_masks") >= 2, F.col("diff_pairs") / pairs).alias("mean_hamming"),
        "mean_ones",
    )


def feature_inclusion_frequency(history: DataFrame, runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of a run's candidates (all, and in its last generation) that select each slot."""
    kept = kept_by_length(history, runs)
    last = kept.groupBy("run_id").agg(F.max("generation").alias("_last"))
    bits = kept.join(last, "run_id").select(
        "run_id", (F.col("generation") == F.col("_last")).alias("_is_last"), F.posexplode("mask").alias("slot", "bit")
    )
    agg = bits.groupBy("run_id", "slot").agg(
        F.avg((F.col("bit") == 1).cast("double")).alias("share_all"),
        F.avg(F.when(F.col("_is_last"), (F.col("bit") == 1).cast("double"))).alias("share_last"),
    )
    names = catalog.select(F.col("slot").cast("int").alias("slot"), F.col("name").alias("feature"))
    return agg.join(F.broadcast(names), "slot", "left").select(
        "run_id", F.col("slot").cast("int"), "feature", "share_all", "share_last"
    )


def repeated_mask_reuse(history: DataFrame) -> DataFrame:
    """Fits repeated for already-scored masks, and masks whose repeats disagree."""
    per_mask = history.groupBy("run_id", "mask").agg(
        F.count(F.lit(1)).alias("k"), (F.max("fitness") - F.min("fitness")).alias("spread")
    )
    return per_mask.groupBy("run_id").agg(
        F.sum("k").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_masks"),
        (F.sum("k") - F.count(F.lit(1))).alias("repeat_fits"),
        F.count(F.when((F.col("k") > 1) & (F.col("spread") > 1e-9), 1)).alias("n_inconsistent"),
        F.coalesce(F.max(F.when((F.col("k") > 1) & (F.col("spread") > 1e-9), F.col("spread"))), F.lit(0.0)).alias("max_spread"),
    )


def tied_generations(history: DataFrame) -> DataFrame:
    """Per generation: distinct fitness values, share of the most frequent, and all-tied flag."""
    per_value = history.where(F.col("fitness").isNotNull()).groupBy(*GEN, "fitness").agg(F.count(F.lit(1)).alias("k"))
    per_gen = per_value.groupBy(*GEN).agg(
        F.sum("k").alias("n_scored"), F.count(F.lit(1)).alias("n_distinct_fitness"), F.max("k").alias("_top")
    )
    return per_gen.select(
        *GEN, "n_scored", "n_distinct_fitness", (F.col("_top") / F.col("n_scored")).alias("top_share"), (F.col("n_distinct_fitness") == 1).alias("all_tied")
    )


def run_status_report(runs: DataFrame, scores: DataFrame, history: DataFrame) -> DataFrame:
    """Per run: logged rows, repeats, NULL fitness, complete generations, status, restart point."""
    raw = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = history.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n_keys"), F.sum(F.col("fitness").isNull().cast("long")).alias("n_null_fitness")
    )
    pop = runs.select("run_id", "population")
    complete = (
        history.join(pop, "run_id")
        .where((F.col("candidate") >= 0) & (F.col("candidate") < F.col("population")))
        .groupBy("run_id", "generation", "population")
        .agg(F.count_distinct("candidate").alias("_c"))
        .where(F.col("_c") == F.col("population"))
        .select("run_id", "generation")
    )
    # Generations 1..k all complete: the k-th complete generation (in order) is k.
    w = Window.partitionBy("run_id").orderBy("generation")
    prefix = (
        complete.where(F.col("generation") >= 1)
        .select("run_id", "generation", F.row_number().over(w).alias("_rn"))
        .where(F.col("generation") == F.col("_rn"))
        .groupBy("run_id")
        .agg(F.max("generation").alias("_prefix"))
    )
    n_complete = complete.groupBy("run_id").agg(F.count(F.lit(1)).alias("complete_generations"))
    out = (
        runs.select("run_id", "run_name", "finished_at")
        .join(raw, "run_id", "left")
        .join(keys, "run_id", "left")
        .join(n_complete, "run_id", "left")
        .join(prefix, "run_id", "left")
    )
    stopped = F.col("finished_at").isNull()
    return out.select(
        "run_id",
        "run_name",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        (F.coalesce("n_rows", F.lit(0)) - F.coalesce("_n_keys", F.lit(0))).alias("n_repeated"),
        F.coalesce("n_null_fitness", F.lit(0)).alias("n_null_fitness"),
        F.coalesce("complete_generations", F.lit(0)).alias("complete_generations"),
        F.when(stopped, "stopped").otherwise("finished").alias("status"),
        F.when(stopped, F.coalesce("_prefix", F.lit(0)) + 1).cast("int").alias("resume_from"),
    )


def settings_comparison(runs: DataFrame, best: DataFrame) -> DataFrame:
    """Per search setting: runs with a score, mean and max best fitness, stopped runs."""
    joined = runs.join(best.select("run_id", F.col("fitness").alias("best")), "run_id")
    return joined.groupBy("population", "generations", "mutation_rate", "selection").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.avg("best").alias("mean_best"),
        F.max("best").alias("max_best"),
        F.sum(F.col("finished_at").isNull().cast("long")).alias("n_stopped"),
    )


def approx_fitness_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each run's fitness (rank error <= m / accuracy)."""
    scored = history.where(F.col("fitness").isNotNull())
    agg = scored.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.percentile_approx("fitness", [0.5, 0.9], accuracy).alias("q")
    )
    return agg.select("run_id", "n_scored", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def best_subset_stability(best: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per model slot (0..29): how many runs' best subsets include it, and the share of runs.

    Features chosen by most runs' best subsets are robust; features chosen by
    few depend on the seed or the settings. ``best`` is the output of
    :func:`best_per_run`.
    """
    n_runs = best.count()  # one number: runs with a scored candidate
    chosen = (
        best.select(F.explode("selected_slots").alias("slot"))
        .where(F.col("slot") < 30)
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n_selected"))
    )
    slots = catalog.where(F.col("slot") < 30).select(F.col("slot").cast("int").alias("slot"), F.col("name").alias("feature"))
    n_selected = F.coalesce("n_selected", F.lit(0))
    return slots.join(chosen, "slot", "left").select(
        "slot",
        "feature",
        F.lit(n_runs).cast("long").alias("n_runs"),
        n_selected.alias("n_selected"),
        (n_selected / F.lit(n_runs) if n_runs > 0 else F.lit(None).cast("double")).alias("share"),
    )


def search_cost(history: DataFrame, runs: DataFrame, times: DataFrame) -> DataFrame:
    """Model fits, memo hits and wall time per generation, with the run's totals.

    A mask costs a fit where the run scores it first and is a memo hit ever
    after, so a generation's fits are the masks whose first generation it is.
    """
    first = history.groupBy("run_id", "mask").agg(F.min("generation").alias("generation"))
    fits = first.groupBy(*GEN).agg(F.count("*").alias("n_fits"))
    sizes = history.groupBy(*GEN).agg(F.count("*").alias("n_candidates"))
    per_gen = sizes.join(fits, GEN, "left").withColumn("n_fits", F.coalesce("n_fits", F.lit(0)))
    per_run = per_gen.groupBy("run_id").agg(F.sum("n_fits").alias("run_fits"), F.sum("n_candidates").alias("_rows"))
    seconds = F.unix_micros("finished_at") - F.unix_micros("started_at")
    wall = times.select(*GEN, (seconds / 1e6).alias("wall_seconds"))
    hit_rate = lambda fits, rows: 1 - F.col(fits) / F.col(rows)
    return (
        per_gen.join(per_run, "run_id")
        .join(runs.select("run_id", "population"), "run_id", "left")
        .join(wall, GEN, "left")
        .select(
            *GEN,
            "population",
            "n_candidates",
            "n_fits",
            hit_rate("n_fits", "n_candidates").alias("hit_rate"),
            "wall_seconds",
            "run_fits",
            hit_rate("run_fits", "_rows").alias("run_hit_rate"),
        )
    )
