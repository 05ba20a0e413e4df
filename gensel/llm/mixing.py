"""Mixes sources to target weights by repeating and leaving out whole documents.

Every document of a source should appear ``target / size`` times. The whole
part is certain. The fraction is settled by pivotal rounding: two fractions
meet, mass moves from one to the other at random until one of them is 0 or 1,
and the other goes on. Blocks of documents do this side by side, and what is
left of each block meets again in the next level of a reduction tree, so the
expected copies are exact and each source's total stays close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.llm.common import stored

#: Documents that meet in one block of the reduction tree.
BLOCK = 64


def source_targets(sources: DataFrame, most: float = 3.0) -> DataFrame:
    """Adds ``target`` to rows of (source, source_size, weight).

    The total size is shared by weight. No target exceeds ``most`` times its
    source's size: the excess is shared again by weight among the others until
    none is above. Targets are 0 where nothing has a size.
    """
    cap = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, n_capped = 0.0, -1
    while True:
        full = F.lit(n_capped >= 0) & (F.col("weight") * F.lit(level) > cap)
        row = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("held"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
            F.count(F.when(full, 1)).alias("capped"),
        ).first()
        if row["capped"] == n_capped or not row["weight"]:
            break
        n_capped, level = row["capped"], (total - row["held"]) / row["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), cap))


def _draw(seed: int, *parts: Column) -> Column:
    """A repeatable number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(2**53))


def _meet(entries: Column, seed: int) -> Column:
    """Settles a block in turn; returns the selected keys and the last open entry."""
    blank = F.struct(F.lit(0).cast("bigint").alias("size"), F.get(entries, 0)["key"].alias("key"), F.lit(0.0).alias("p"))

    def step(state: Column, new: Column) -> Column:
        old, both = state["open"], state["open"]["p"] + new["p"]
        draw = _draw(seed, old["key"], new["key"])
        old_wins = F.when(both < 1, draw * both < old["p"]).otherwise(draw * (2 - both) < 1 - new["p"])
        goes_on = F.when((both < 1) == old_wins, F.struct(old["size"], old["key"])).otherwise(
            F.struct(new["size"], new["key"])
        )
        won = F.when(old_wins, old["key"]).otherwise(new["key"])
        chosen = F.when(both < 1, state["chosen"]).otherwise(F.concat(state["chosen"], F.array(won)))
        left = F.when(both < 1, both).otherwise(both - 1)
        return F.struct(
            chosen.alias("chosen"),
            F.struct(goes_on["size"].alias("size"), goes_on["key"].alias("key"), left.alias("p")).alias("open"),
        )

    keys = F.transform(entries, lambda e: e["key"])
    start = F.struct(F.slice(keys, 1, 0).alias("chosen"), blank.alias("open"))
    return F.aggregate(entries, start, step)


def copy_plan(docs: DataFrame, weights: DataFrame, most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document is taken.

    ``docs`` has (key, source, size); ``weights`` has (source, weight), one row
    per source, null being a source of its own. Returns one row per key and
    source: ``key, source, source_size, target, copies``. Rows that repeat a key
    within a source share one decision. A null size counts as 0, and a source
    without a size is left out (0 copies). The same rows give the same plan.
    """
    units = stored(
        docs.groupBy("source", "key").agg(F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("size")), "mix-units"
    )
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    same = sizes["source"].eqNullSafe(weights["source"])
    weighted = sizes.join(weights, same, "left").select(
        sizes["source"], "source_size", "n", F.coalesce(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    )
    sources = stored(source_targets(stored(weighted, "mix-sources"), most), "mix-targets")
    joined = units.join(sources, units["source"].eqNullSafe(sources["source"])).select(
        units["source"],
        "key",
        "size",
        "source_size",
        "target",
        "n",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("rate"),
    )
    open_ = joined.select(
        "source", "key", "size", (F.col("rate") - F.floor("rate")).alias("p"), F.col("n").alias("left")
    ).where("p > 0")
    most_rows = sources.agg(F.max("n")).first()[0] or 0
    chosen, level = [], 0
    while most_rows:
        blocks = F.ceil(F.col("left") / F.lit(BLOCK))
        met = (
            open_.withColumn("left", blocks)
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.col("left")))
            .groupBy("source", "left", "block")
            .agg(F.sort_array(F.collect_list(F.struct("size", "key", "p"))).alias("entries"))
            .select("source", "left", _meet(F.col("entries"), seed + level).alias("met"))
        )
        met = stored(met, f"mix-level{level}")
        chosen.append(met.select("source", F.explode("met.chosen").alias("key")))
        open_ = met.select("source", "met.open.key", "met.open.size", "met.open.p", "left")
        if most_rows <= BLOCK:
            last = open_.where(_draw(seed + level, F.col("key")) < F.col("p"))
            chosen.append(last.select("source", "key"))
            break
        most_rows, level = -(-most_rows // BLOCK), level + 1
    plan = joined.withColumn("extra", F.lit(0))
    if chosen:
        picked = chosen[0]
        for more in chosen[1:]:
            picked = picked.unionByName(more)
        picked = picked.select(F.col("source").alias("s"), F.col("key").alias("k"), F.lit(1).alias("extra"))
        on = joined["source"].eqNullSafe(picked["s"]) & joined["key"].eqNullSafe(picked["k"])
        plan = joined.join(picked, on, "left")
    copies = F.floor("rate") + F.coalesce(F.col("extra"), F.lit(0))
    return plan.select("key", "source", "source_size", "target", copies.cast("int").alias("copies"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Gives the distinct values of ``source``, in code point order with null last, the weights in turn."""
    from pyspark.sql import Window

    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source").distinct().select("source", F.get(table, place % len(weights)).alias("weight"))
