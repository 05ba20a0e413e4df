"""Jobs over the raw roster lines: ingest, examples and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gensel.functions import columns as C
from gensel.operators import examples as E
from gensel.plans.common import DEFAULT_SUBSET, catalog, dataset_path, examples, read_table, roster
from gensel.sources.roster import N_SLOTS, write_roster_tables
from gensel.sources.roster_repair import repair_lines


def ingest_roster_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates every roster line; writes the typed table and the quarantine.

    Returns the typed table as written (one row per valid line, keyed by feed
    and line_no). Both outputs are rewritten whole on each run, so reruns are
    idempotent.
    """
    cat = catalog(spark, base_dir)
    typed_path = dataset_path(spark, base_dir, "roster_typed")
    quarantine_path = dataset_path(spark, base_dir, "roster_quarantine")
    write_roster_tables(read_table(spark, base_dir, "roster_lines"), cat, typed_path, quarantine_path)
    return spark.read.parquet(typed_path)


def repair_quarantined_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves rejected lines that can be repaired safely from the quarantine to the typed table.

    Returns the repaired records with the repair that each one needed. All tables
    are rewritten whole from the raw lines, so a rerun adds no record twice and
    mends what a stopped run left. A later ingest writes them without repairs again.
    """
    typed, _, cat = roster(spark, base_dir)
    repaired, remaining = repair_lines(read_table(spark, base_dir, "roster_lines"), cat)
    path = dataset_path(spark, base_dir, "roster_repaired")
    repaired.write.mode("overwrite").parquet(path)
    repaired = spark.read.parquet(path)
    whole = typed.unionByName(repaired.drop("repair"))
    whole.write.mode("overwrite").parquet(dataset_path(spark, base_dir, "roster_typed"))
    remaining.write.mode("overwrite").parquet(dataset_path(spark, base_dir, "roster_quarantine"))
    return repaired


def build_labelled_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled examples under the corrected tag rules, written as a table and returned."""
    df, _ = examples(spark, base_dir)
    path = dataset_path(spark, base_dir, "labelled_examples")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def build_labelled_examples_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled examples under the original tag rules, quirks included."""
    df, _ = examples(spark, base_dir, compat=True)
    return df


def quarantine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected lines per (feed, reason): count and first line number."""
    _, quarantine, _ = roster(spark, base_dir)
    return quarantine.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def feed_volume_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed: lines, valid lines, examples, first/last arrival and late lines."""
    lines = read_table(spark, base_dir, "roster_lines")
    typed, _, cat = roster(spark, base_dir)
    # One row per feed and arrival time, so that a large feed is small before the join.
    arrivals = lines.groupBy("feed", "received_at").agg(F.count(F.lit(1)).alias("n"))
    per_line = arrivals.groupBy("feed").agg(
        F.sum("n").alias("n_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    late = (
        arrivals.join(per_line.select("feed", "first_received"), "feed")
        .where(F.col("received_at") > F.col("first_received") + F.expr("INTERVAL 24 HOURS"))
        .groupBy("feed")
        .agg(F.sum("n").alias("n_late"))
    )
    counts = E.valid_and_examples_per_feed(typed)
    out = per_line.join(counts, "feed", "left").join(late, "feed", "left")
    return out.select(
        "feed",
        "n_lines",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_examples", F.lit(0)).alias("n_examples"),
        "first_received",
        "last_received",
        F.coalesce("n_late", F.lit(0)).alias("n_late"),
    )


def duplicate_roster_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line texts that occur more than once, with their earliest occurrence."""
    lines = read_table(spark, base_dir, "roster_lines")
    first = F.min(F.struct("received_at", "feed", "line_no"))
    agg = lines.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("feed").alias("n_feeds"),
        first.alias("first"),
    )
    return agg.where(F.col("n_copies") > 1).select(
        "line", "n_copies", "n_feeds", F.col("first.feed").alias("first_feed"), F.col("first.line_no").alias("first_line_no")
    )


def unknown_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-standard position tags, and whether trimming and upper-casing fixes them."""
    typed, _, _ = roster(spark, base_dir)
    tags = typed.select("feed", "line_no", F.explode(F.split("positions", "/", -1)).alias("tag")).where(
        (F.col("tag") != "") & ~F.col("tag").isin(list(C.STANDARD_TAGS))
    )
    return tags.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_tags"),
        F.count_distinct("feed", "line_no").alias("n_records"),
    ).select("tag", "n_tags", "n_records", F.upper(F.regexp_replace("tag", r"^\s+|\s+$", "")).isin(list(C.STANDARD_TAGS)).alias("fixable"))


def compat_vs_default_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records whose label lists differ between the original and corrected tag rules.

    Both lists are computed per record with array functions, so no join or
    shuffle is needed.
    """
    typed, _, _ = roster(spark, base_dir)
    p = F.col("positions")
    default = F.transform(F.filter(C.default_tags(p), lambda t: C.keep_default_tag(t)), lambda t: C.attacking_label(t))
    compat = F.transform(C.compat_tags(p), lambda t: C.attacking_label(t))
    out = typed.select("feed", "line_no", "positions", default.alias("default_labels"), compat.alias("compat_labels"))
    return out.where(F.col("default_labels") != F.col("compat_labels"))


def examples_per_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many records yield k examples, and how many of those are mixed-label."""
    typed, _, _ = roster(spark, base_dir)
    labels = F.transform(F.filter(C.default_tags(F.col("positions")), lambda t: C.keep_default_tag(t)), lambda t: C.attacking_label(t))
    per = typed.select(labels.alias("labels")).select(
        F.size("labels").cast("int").alias("k"),
        (F.array_contains("labels", 0) & F.array_contains("labels", 1)).alias("mixed"),
    )
    return per.groupBy("k").agg(F.count(F.lit(1)).alias("n_records"), F.sum(F.col("mixed").cast("long")).alias("n_mixed"))


def feature_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range, mean, sample stddev and distinct count of each of the 31 slots.

    The records are unpivoted to (slot, value) so one aggregation serves every
    slot; the distinct count is exact.
    """
    typed, _, cat = roster(spark, base_dir)
    long = typed.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(cat.column(s)).alias("v")) for s in range(N_SLOTS)])).alias("e")
    ).select("e.slot", "e.v")
    agg = long.groupBy("slot").agg(
        F.count("v").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.count_distinct("v").alias("n_distinct"),
    )
    names = read_table(spark, base_dir, "feature_catalog").select(F.col("slot").cast("int"), F.col("name").alias("feature"))
    return agg.join(F.broadcast(names), "slot", "left").select(
        F.col("slot").cast("int"), "feature", "n", "min", "max", "mean", "stddev", "n_distinct"
    )


def label_rate_by_nationality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attacking share and data share of the examples per nationality."""
    ex, _ = examples(spark, base_dir, keep=("nationality",))
    per = ex.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("n_examples"), F.sum(F.col("label").cast("long")).alias("n_pos")
    )
    total = F.col("total")
    return per.crossJoin(per.agg(F.sum("n_examples").alias("total"))).select(
        "nationality", "n_examples", "n_pos", (F.col("n_pos") / F.col("n_examples")).alias("rate"), (F.col("n_examples") / total).alias("share")
    )


def namesake_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names whose valid records hold two or more distinct feature vectors."""
    typed, _, cat = roster(spark, base_dir)
    vec = F.array(*[F.col(c) for c in cat.all_columns])
    agg = typed.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct(vec).alias("n_versions"),
        F.count_distinct("feed").alias("n_feeds"),
        F.count_distinct("nationality").alias("n_nationalities"),
    )
    return agg.where(F.col("n_versions") >= 2)


def holdout_split_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train or test side of every distinct player name."""
    typed, _, _ = roster(spark, base_dir)
    per = typed.groupBy("name").agg(F.count(F.lit(1)).alias("n_records"))
    h = C.split_hash(F.col("name"))
    return per.select(
        "name", h.alias("h"), F.when(C.is_train(F.col("name")), "train").otherwise("test").alias("split"), "n_records"
    )


def class_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Examples and distinct names per (split, label), with the share within the split."""
    ex, _ = examples(spark, base_dir)
    side = F.when(C.is_train(F.col("name")), "train").otherwise("test")
    per = ex.withColumn("split", side).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("n_examples"), F.count_distinct("name").alias("n_names")
    )
    return per.select(
        "split", "label", "n_examples", "n_names", (F.col("n_examples") / F.sum("n_examples").over(Window.partitionBy("split"))).alias("share")
    )


def filter_by_tag_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines naming two or three preferred-position tags."""
    return E.filter_by_tag_count(read_table(spark, base_dir, "roster_lines"), 2, 3)


def drop_sentinel_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose club-kit field is not the missing-value sentinel '?'."""
    return E.drop_sentinel_rows(read_table(spark, base_dir, "roster_lines"))


def tag_at_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """First, second and remaining position pieces of every line."""
    return E.tag_at_position(read_table(spark, base_dir, "roster_lines"))


def mask_features_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Examples with every feature outside the default subset set to zero."""
    ex, cat = examples(spark, base_dir)
    mask = [1 if n in DEFAULT_SUBSET else 0 for n in cat.model_features]
    return E.mask_features_zero(ex, cat, mask)


def apply_selected_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Examples projected onto the default subset."""
    ex, cat = examples(spark, base_dir)
    return E.apply_selected_features(ex, cat, DEFAULT_SUBSET)


def resolve_subset_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each requested feature name resolves to a catalogue feature."""
    from gensel.sources.requests import resolve_names

    return resolve_names(read_table(spark, base_dir, "subset_requests"), read_table(spark, base_dir, "feature_catalog"))


def approx_feature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles of each slot (rank error at most n / 10000) in one aggregation."""
    typed, _, cat = roster(spark, base_dir)
    long = typed.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("slot"), F.col(cat.column(s)).alias("v")) for s in range(N_SLOTS)])).alias("e")
    ).select("e.slot", "e.v")
    agg = long.groupBy("slot").agg(F.percentile_approx("v", [0.25, 0.5, 0.75], 10000).alias("q"))
    names = read_table(spark, base_dir, "feature_catalog").select(F.col("slot").cast("int"), F.col("name").alias("feature"))
    return agg.join(F.broadcast(names), "slot", "left").select(
        F.col("slot").cast("int"), "feature", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def approx_distinct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact record count and HyperLogLog++ distinct-name estimate per nationality.

    The sketches are merged map-side, so the nationality holding a tenth of
    all lines never gathers its names in one task.
    """
    typed, _, _ = roster(spark, base_dir)
    return typed.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("n_records"), F.approx_count_distinct("name", 0.02).alias("approx_names")
    )


def near_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names that differ only in case, white space or Unicode form.

    Names are deduplicated first, so the normaliser (NFKC, case folding and
    white-space collapsing, which Spark has no built-in for) runs once per
    distinct name in an Arrow-batched pandas UDF.
    """
    from gensel.functions.text import normal_name

    typed, _, _ = roster(spark, base_dir)
    per_name = typed.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normed = per_name.withColumn("norm_name", normal_name(F.col("name")))
    agg = normed.groupBy("norm_name").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").alias("n_records"),
        F.array_sort(F.collect_list("name")).alias("variants"),
    )
    return agg.where(F.col("n_variants") >= 2)
