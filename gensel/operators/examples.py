"""Labelled examples from typed roster records, and the projections on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.functions import columns as C
from gensel.sources.roster import MODEL_SLOTS, FeatureCatalog

KEY = ["feed", "line_no", "slot"]


def build_labelled_examples(
    records: DataFrame,
    catalog: FeatureCatalog,
    compat: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per kept position tag of each record, labelled 1 for attacking tags.

    Corrected rules (``compat=False``): split at every '/', drop empty tags and
    tags containing 'GK', keep repeats and unknown codes. Original rules
    (``compat=True``): see :func:`gensel.functions.columns.compat_tags`.
    ``slot`` is the 1-based position of the tag in the record's tag list.
    One ``posexplode`` over one scan yields every tag position, so the table
    is never re-read per position.
    """
    tags = C.compat_tags(F.col("positions")) if compat else C.default_tags(F.col("positions"))
    features = catalog.model_features
    exploded = records.select(
        "feed", "line_no", "name", *keep, *features, F.posexplode(tags).alias("pos", "tag")
    )
    if not compat:
        exploded = exploded.where(C.keep_default_tag(F.col("tag")))
    return exploded.select(
        "feed",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("slot"),
        "name",
        *keep,
        "tag",
        C.attacking_label(F.col("tag")).alias("label"),
        *features,
    )


def examples_per_record_count(positions: Column) -> Column:
    """Number of examples the corrected tag rules make from a record's positions."""
    return F.size(F.filter(C.default_tags(positions), lambda t: C.keep_default_tag(t)))


def valid_and_examples_per_feed(records: DataFrame) -> DataFrame:
    """(feed, n_valid, n_examples) from typed records in one pass, without exploding tags."""
    return records.groupBy("feed").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.sum(examples_per_record_count(F.col("positions"))).cast("long").alias("n_examples"),
    )


def with_split(examples: DataFrame, key: str = "name") -> DataFrame:
    """Adds the boolean ``train`` column of the hold-out split by the key's hash."""
    return examples.withColumn("train", C.is_train(F.col(key).cast("string")))


def mask_features_zero(examples: DataFrame, catalog: FeatureCatalog, mask: Sequence[int]) -> DataFrame:
    """Multiplies each model feature by its bit; the table keeps its width."""
    if len(mask) != MODEL_SLOTS:
        raise ValueError(f"mask has {len(mask)} bits, expected {MODEL_SLOTS}")
    if any(b not in (0, 1) for b in mask):
        raise ValueError("mask bits must be 0 or 1")
    return examples.select(
        *KEY,
        "label",
        *[(F.col(c) * F.lit(int(b))).cast("bigint").alias(c) for c, b in zip(catalog.model_features, mask)],
    )


def apply_selected_features(examples: DataFrame, catalog: FeatureCatalog, subset: Sequence[str]) -> DataFrame:
    """Projects examples onto the chosen features, in slot order, values unchanged."""
    chosen = ordered_subset(catalog, subset)
    return examples.select(*KEY, "label", *chosen)


def ordered_subset(catalog: FeatureCatalog, subset: Sequence[str]) -> list[str]:
    """Distinct feature names of a subset in slot order; unknown names raise."""
    names = catalog.model_features
    unknown = sorted(set(subset) - set(names))
    if unknown:
        raise ValueError(f"unknown features: {unknown}")
    wanted = set(subset)
    return [n for n in names if n in wanted]


def mask_to_subset(catalog: FeatureCatalog, mask: Sequence[int]) -> list[str]:
    """Features whose bit is 1; bits beyond the last feature are ignored."""
    return [name for name, bit in zip(catalog.model_features, mask, strict=False) if bit == 1]


def filter_by_tag_count(lines: DataFrame, lo: int = 2, hi: int = 3) -> DataFrame:
    """Lines with at least 16 fields whose field 15 splits at '/' into lo..hi pieces.

    Empty pieces count, so '' has one piece and 'ST/' two.
    """
    fields = F.split(F.col("line"), ",", -1)
    with_pos = lines.select("feed", "line_no", fields.alias("fields")).where(F.size("fields") >= 16)
    positions = F.get(F.col("fields"), 15)
    counted = with_pos.select(
        "feed", "line_no", positions.alias("positions"), F.size(F.split(positions, "/", -1)).cast("int").alias("n_tags")
    )
    return counted.where(F.col("n_tags").between(lo, hi))


def drop_sentinel_rows(lines: DataFrame, field: int = 6, sentinel: str = "?") -> DataFrame:
    """Lines with more than ``field`` fields whose field is not exactly the sentinel."""
    fields = F.split(F.col("line"), ",", -1)
    with_f = lines.select("feed", "line_no", fields.alias("fields")).where(F.size("fields") > field)
    return with_f.select("feed", "line_no", F.get(F.col("fields"), field).alias("club_kit")).where(
        F.col("club_kit") != F.lit(sentinel)
    )


def tag_at_position(lines: DataFrame) -> DataFrame:
    """First, second and remaining preferred-position pieces of every line with 16+ fields."""
    fields = F.split(F.col("line"), ",", -1)
    with_pos = lines.select("feed", "line_no", fields.alias("fields")).where(F.size("fields") >= 16)
    p = F.get(F.col("fields"), 15)
    return with_pos.select(
        "feed",
        "line_no",
        p.alias("positions"),
        C.tag_at(p, 1).alias("tag_1"),
        C.tag_at(p, 2).alias("tag_2"),
        C.tag_at(p, 3).alias("tag_rest"),
    )


def exclude_containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose column does not contain ``text`` (case-sensitive substring test)."""
    return df.where(~F.col(column).contains(text))


def mask_features(df: DataFrame, catalog: FeatureCatalog, mask: Sequence[int], mode: str = "drop",
                  keep: Sequence[str] = KEY + ["label"]) -> DataFrame:
    """Applies a feature mask: ``zero`` keeps the width, ``drop`` keeps only selected columns.

    Both give models with the same fit; dropping also lets the scan skip the
    unselected columns.
    """
    if mode == "zero":
        return mask_features_zero(df, catalog, mask)
    if mode != "drop":
        raise ValueError(f"unknown mode {mode!r}")
    if len(mask) != MODEL_SLOTS:
        raise ValueError(f"mask has {len(mask)} bits, expected {MODEL_SLOTS}")
    return df.select(*keep, *mask_to_subset(catalog, mask))


def holdout_split(df: DataFrame, key: str | None = "name", train: float = C.TRAIN_SHARE, seed: int = 12):
    """(train, test) halves of a table.

    With a key column, a row's side depends only on the MD5 hash of
    ``'split:<seed>:' + key``, so all rows of one key stay together and the
    split ignores partitioning. With ``key=None`` it is Spark's seeded random
    row split, which depends on partitioning.
    """
    if key is None:
        return tuple(df.randomSplit([train, 1 - train], seed=seed))
    side = C.is_train(F.col(key), f"split:{seed}:", train)
    return df.where(side), df.where(~side)
