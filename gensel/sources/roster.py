"""Raw roster lines: strict parsing, the typed roster table and its quarantine.

A roster line is comma-separated with no quoting, no escaping and no trimming.
Field 0 is the player name, 1 the nationality, 4 the club, 15 the '/'-joined
preferred positions and 17..47 the 31 integer feature slots. A line is valid
only when it has at least 48 fields and every feature field is an optional '-'
followed by ASCII digits that fit a bigint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FIELDS = 48
FIRST_FEATURE_FIELD = 17
N_SLOTS = 31
MODEL_SLOTS = 30  # slot 30 is parsed and checked but never a model feature
NAME_FIELD, NATIONALITY_FIELD, CLUB_FIELD, CLUB_KIT_FIELD, POSITIONS_FIELD = 0, 1, 4, 6, 15

REASON_EMPTY, REASON_SHORT, REASON_BAD_FEATURE = "empty", "short", "bad_feature"


@dataclass(frozen=True)
class FeatureCatalog:
    """Names of the feature slots, read from the fixed ``feature_catalog`` table."""

    names: tuple  # index = slot; None for a slot without a name

    @classmethod
    def from_table(cls, catalog: DataFrame) -> "FeatureCatalog":
        """One name per slot; a slot listed twice is an error."""
        named = catalog.where(F.col("slot").between(0, N_SLOTS - 1)).groupBy("slot")
        rows = named.agg(F.first("name").alias("name"), F.count("*").alias("n")).collect()
        if repeated := [r["slot"] for r in rows if r["n"] > 1]:
            raise ValueError(f"feature_catalog lists slots more than once: {repeated}")
        by_slot = {int(r["slot"]): r["name"] for r in rows}
        return cls(tuple(by_slot.get(s) for s in range(N_SLOTS)))

    def column(self, slot: int) -> str:
        """Output column of a slot: its name, or ``feature_<slot>`` when unnamed."""
        name = self.names[slot]
        return name if name is not None else f"feature_{slot}"

    @property
    def model_features(self) -> list[str]:
        """The named model features, slots 0..29, in slot order."""
        return [self.column(s) for s in range(MODEL_SLOTS)]

    @property
    def all_columns(self) -> list[str]:
        return [self.column(s) for s in range(N_SLOTS)]

    def slot_of(self, feature: str) -> int:
        return self.model_features.index(feature)


@dataclass(frozen=True)
class TableFeatures:
    """The feature columns of any table, in mask order."""

    model_features: tuple


def _fields() -> Column:
    return F.split(F.col("line"), ",", -1)


# Whole-line shape of a valid line: 17 free fields, then 31 integer fields,
# then optionally more fields. Possessive quantifiers keep the match linear.
# Up to 18 digits always fit a bigint, so a line matching the first pattern
# is valid; only a line with a longer digit run needs the per-field range check.
_VALID_SHAPE = r"(?s)\A(?:[^,]*+,){17}(?:-?[0-9]{1,18}+,){30}-?[0-9]{1,18}+(?:,.*)?\z"
_LOOSE_SHAPE = r"(?s)\A(?:[^,]*+,){17}(?:-?[0-9]++,){30}-?[0-9]++(?:,.*)?\z"


def _n_fields(line: Column) -> Column:
    """Comma-separated field count without building the array."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit(""))) + 1


def validation_reason(line: Column) -> Column:
    """NULL for a valid line, else the first reason that applies.

    ``empty`` for the empty line, ``short`` for fewer than 48 fields,
    ``bad_feature`` when a feature field is not a plain bigint (header lines
    included). A valid line costs one regular-expression match, which comes first
    as its shape rules out all reasons; the split and the range check of its
    fields run only for lines with a digit run too long to be sure of.
    """
    features = F.slice(F.split(line, ",", -1), FIRST_FEATURE_FIELD + 1, N_SLOTS)
    in_range = F.forall(features, lambda field: field.try_cast("bigint").isNotNull())
    return (
        F.when(line.rlike(_VALID_SHAPE), F.lit(None).cast("string"))
        .when(line == "", F.lit(REASON_EMPTY))
        .when(_n_fields(line) < MIN_FIELDS, F.lit(REASON_SHORT))
        .when(line.rlike(_LOOSE_SHAPE) & in_range, F.lit(None).cast("string"))
        .otherwise(F.lit(REASON_BAD_FEATURE))
    )


def with_validation(lines: DataFrame) -> DataFrame:
    """Adds ``reason`` (NULL when valid) and ``fields`` (the split line)."""
    return lines.withColumn("reason", validation_reason(F.col("line"))).withColumn("fields", _fields())


def typed_columns(fields: Column, catalog: FeatureCatalog) -> list[Column]:
    """The columns of the typed roster table that come from the fields of a valid line."""
    return [
        F.get(fields, NAME_FIELD).alias("name"),
        F.get(fields, NATIONALITY_FIELD).alias("nationality"),
        F.get(fields, CLUB_FIELD).alias("club"),
        F.get(fields, POSITIONS_FIELD).alias("positions"),
        *[F.get(fields, FIRST_FEATURE_FIELD + s).cast("bigint").alias(catalog.column(s)) for s in range(N_SLOTS)],
    ]


def parse_roster(lines: DataFrame, catalog: FeatureCatalog) -> tuple[DataFrame, DataFrame]:
    """Split roster lines into (typed valid records, quarantined lines).

    Typed rows carry feed, line_no, received_at, name, nationality, club,
    positions (all verbatim) and one bigint column per slot. Quarantine rows
    carry feed, line_no, line and reason. Together they hold every input line
    exactly once.
    """
    checked = with_validation(lines)
    typed = checked.where(F.col("reason").isNull()).select(
        "feed", "line_no", "received_at", *typed_columns(F.col("fields"), catalog)
    )
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "feed", "line_no", "line", "reason"
    )
    return typed, quarantine


def write_roster_tables(
    lines: DataFrame, catalog: FeatureCatalog, typed_path: str, quarantine_path: str
) -> tuple[str, str]:
    """Writes the typed roster table and the quarantine.

    Both are fully rewritten from the input on every run, so a rerun or a
    restart after a failure leaves exactly one row per input line: no
    duplicates, no losses. Spark's output committer makes each write atomic
    per job.
    """
    typed, quarantine = parse_roster(lines, catalog)
    typed.write.mode("overwrite").parquet(typed_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return typed_path, quarantine_path
