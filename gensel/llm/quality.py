"""Heuristic quality rules: one table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.llm.common import ascii_lower, let, words_of

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be this are by from or "
    "le la les de des et un une est dans que qui pour pas sur en du "
    "der die das und ist von mit den ein eine zu im nicht sich auf für "
    "el los las y por con para una se no su del al lo como más"
).split()


class Rule(NamedTuple):
    """A document fails when ``metric`` lies below ``least`` or above ``most`` (None: open)."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


#: The base rules: too short, or mostly made of repeated three-word windows.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "repeat_word_ratio", most=0.5),
)

#: Limits in the spirit of the published heuristics for web text.
RULES = BASE_RULES + (
    Rule("word_length", "mean_word_length", least=2, most=12),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window whose text occurs again in the document."""

    def covered(windows: Column) -> Column:
        starts = F.array_sort(
            F.array_compact(
                F.transform(
                    windows,
                    lambda e, k: F.when(
                        (e["w"] == F.get(windows, k + 1)["w"])
                        | ((k > 0) & (e["w"] == F.get(windows, F.greatest(k - 1, F.lit(0)))["w"])),
                        e["i"],
                    ),
                )
            )
        )
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - p, F.lit(3)))),
                F.lit(0),
                lambda total, step: total + step,
            ),
        )

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(F.sort_array(placed), covered)
        )

    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(windows, count)


def with_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Adds the column ``quality``: a struct of counts, ratios, ``failed`` (rule names) and ``kept``.

    A null text counts as empty; ratios of an empty text are 0. An input column
    named ``quality`` is replaced. Rows are neither dropped nor merged, so
    repeated rows get equal results.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    blank = "[^\\x20\\x09-\\x0D]"
    by_words = let(
        words_of(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: ascii_lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        ),
    )
    by_lines = let(
        F.filter(F.split(body, "\n"), lambda x: x.rlike(blank)),
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    counted = docs.withColumn(
        "quality",
        F.struct(
            by_words.alias("w"),
            by_lines.alias("l"),
            F.length(F.translate(body, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        ),
    )
    q = F.col("quality")
    n_words, n_lines = q["w"]["n_words"], q["l"]["n_lines"]
    ratio = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    metrics = {
        "n_words": n_words,
        "word_chars": q["word_chars"],
        "n_symbols": q["n_symbols"],
        "n_dup_lines": q["l"]["n_dup_lines"],
        "n_repeat_words": q["w"]["n_repeat_words"],
        "mean_word_length": ratio(q["word_chars"], n_words),
        "symbol_ratio": ratio(q["n_symbols"], n_words),
        "stop_word_ratio": ratio(q["w"]["n_stop_words"], n_words),
        "dup_line_ratio": ratio(q["l"]["n_dup_lines"], n_lines),
        "repeat_word_ratio": ratio(q["w"]["n_repeat_words"], n_words),
    }
    tests = []
    for rule in rules:
        value, fails = metrics[rule.metric], F.lit(False)
        if rule.least is not None:
            fails = fails | (value < rule.least)
        if rule.most is not None:
            fails = fails | (value > rule.most)
        tests.append(F.when(fails, F.lit(rule.name)))
    failed = F.array_compact(F.array(*tests)) if tests else F.array().cast("array<string>")
    return counted.withColumn(
        "quality",
        F.struct(
            *[value.alias(name) for name, value in metrics.items()],
            failed.alias("failed"),
            (F.size(failed) == 0).alias("kept"),
        ),
    )
