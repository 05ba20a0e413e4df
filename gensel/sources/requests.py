"""Resolution of user-requested feature subsets against the feature catalogue.

A requested name matches a catalogue feature (slots 0..29) when, trimmed of
white space, it equals the feature's name ignoring case. The catalogue is a
fixed table of 31 rows, so its names travel as a literal array and every
request resolves with array functions on its own row: no join, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.sources.roster import MODEL_SLOTS, FeatureCatalog


def _norm(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _catalog_arrays(catalog: DataFrame) -> tuple[Column, Column]:
    cat = FeatureCatalog.from_table(catalog)
    names = [cat.names[s] for s in range(MODEL_SLOTS)]
    lowered = F.array(*[F.lit(n.lower() if n is not None else None) for n in names])
    exact = F.array(*[F.lit(n) for n in names])
    return lowered, exact


def _slot_of(element: Column, lowered: Column) -> Column:
    """0-based slot of a requested name, -1 when it matches nothing."""
    return F.coalesce(F.array_position(lowered, _norm(element)).cast("int"), F.lit(0)) - 1


def resolve_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, valid, features): matched names in slot order, NULL when invalid.

    A request is valid when its list is not NULL and every element matches; a
    repeated name counts once and an empty list is valid (no features).
    """
    lowered, exact = _catalog_arrays(catalog)
    slots = F.transform(F.col("features"), lambda e: F.when(e.isNull(), F.lit(-1)).otherwise(_slot_of(e, lowered)))
    valid = F.col("features").isNotNull() & F.forall(slots, lambda s: s >= 0)
    names = F.transform(F.array_sort(F.array_distinct(slots)), lambda s: F.element_at(exact, s + 1))
    return requests.select(
        "request_id",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        F.when(valid, names).alias("features"),
    )


def resolve_names(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per element of each non-NULL request list, explaining its resolution.

    status is 'null', 'empty', 'unknown', 'repeat' (matches a feature matched
    earlier in the same list) or 'ok'; feature and slot are set for 'ok' and
    'repeat'.
    """
    lowered, exact = _catalog_arrays(catalog)
    slots = F.transform(F.col("features"), lambda e: F.when(e.isNull(), F.lit(-1)).otherwise(_slot_of(e, lowered)))
    exploded = requests.where(F.col("features").isNotNull()).select(
        "request_id", slots.alias("slots"), F.posexplode("features").alias("position", "raw")
    )
    slot = F.get(F.col("slots"), F.col("position"))
    earlier = F.slice(F.col("slots"), 1, F.col("position"))
    matched = slot >= 0
    status = (
        F.when(F.col("raw").isNull(), "null")
        .when(F.regexp_replace("raw", r"^\s+|\s+$", "") == "", "empty")
        .when(~matched, "unknown")
        .when((F.col("position") > 0) & F.array_contains(earlier, slot), "repeat")
        .otherwise("ok")
    )
    return exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        "raw",
        status.alias("status"),
        F.when(matched, F.element_at(exact, slot + 1)).alias("feature"),
        F.when(matched, slot).cast("int").alias("slot"),
    )
