"""Repairs rejected roster lines whose intended values are beyond doubt.

Two repairs are tried in turn, and the first that makes a line valid counts:

* ``features`` takes spaces around a feature and a decimal part of zeros away,
  so `` 64`` is read as 64 and ``7.0`` as 7.
* ``name`` takes the first comma for a part of the name if a space follows it, as
  in ``Doe, Jo``, which moves all later fields back to their places. The features
  are then repaired as above.

Blank, missing and text values are never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.sources.roster import FIRST_FEATURE_FIELD, MIN_FIELDS, FeatureCatalog, typed_columns, validation_reason


def _plain_features(line: Column) -> Column:
    """The line with its features freed of outer spaces and of decimal zeros."""
    fields = F.split(line, ",", -1)
    features = F.slice(fields, FIRST_FEATURE_FIELD + 1, MIN_FIELDS - FIRST_FEATURE_FIELD)
    plain = F.transform(features, lambda x: F.regexp_replace(F.trim(x), r"\.0+\z", ""))
    rest = F.slice(fields, F.lit(MIN_FIELDS + 1), F.size(fields))
    return F.array_join(F.concat(F.slice(fields, 1, FIRST_FEATURE_FIELD), plain, rest), ",")


def repair_lines(lines: DataFrame, catalog: FeatureCatalog) -> tuple[DataFrame, DataFrame]:
    """(repaired records, remaining quarantine) of the invalid lines among ``lines``.

    Repaired records have the columns of the typed roster table and ``repair``, the
    name of the repair; the quarantine keeps each line as it came, with its reason.
    Together they hold every invalid line once.
    """
    invalid = lines.withColumn("reason", validation_reason(F.col("line"))).where(F.col("reason").isNotNull())
    start, line = F.split("line", ",", 2), F.col("line")
    # Without its first field, a line cut inside the name has all fields in their places.
    rest = F.when(F.get(start, F.lit(1)).startswith(" "), F.get(start, F.lit(1)))
    tries = [("features", F.lit(""), line), ("name", F.concat(F.get(start, F.lit(0)), F.lit(",")), rest)]
    tries = F.array(*[
        F.struct(F.lit(repair).alias("repair"), surname.alias("surname"), _plain_features(text).alias("text"))
        for repair, surname, text in tries
    ])
    valid = F.filter(tries, lambda t: t["text"].isNotNull() & validation_reason(t["text"]).isNull())
    tried = invalid.select("feed", "line_no", "received_at", "line", "reason", F.explode_outer(F.slice(valid, 1, 1)).alias("t"))
    name, *others = typed_columns(F.split("t.text", ",", -1), catalog)
    repaired = tried.where(F.col("t").isNotNull()).select(
        "feed", "line_no", "received_at", "t.repair", F.concat("t.surname", name).alias("name"), *others
    )
    return repaired, tried.where(F.col("t").isNull()).select("feed", "line_no", "line", "reason")
