"""Turns chat records of many layouts into one training format.

A record's layout is recognised by its fingerprint: the hash of the nested
field paths that hold a value. The fingerprint selects a declarative mapping
from the layout's fields to canonical turns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END, ROLE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


class Layout(NamedTuple):
    """One record layout.

    ``required`` and ``optional`` are field paths (``messages[].role``).
    ``turns`` lists (role, path) pairs: a role in quotes is a fixed one, any
    other names the path that holds it. Paths below one array give one turn
    for each element.
    """

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    turns: Sequence[tuple[str, str]]


LAYOUTS = (
    Layout("turn_rows", (), ("role", "text"), (("role", "text"),)),
    Layout(
        "prompt",
        ("prompt",),
        ("system", "completion", "response", "answer"),
        (
            ("'system'", "system"),
            ("'user'", "prompt"),
            ("'assistant'", "completion"),
            ("'assistant'", "response"),
            ("'assistant'", "answer"),
        ),
    ),
    Layout(
        "instruction",
        ("instruction",),
        ("system", "input", "output", "response"),
        (
            ("'system'", "system"),
            ("'user'", "instruction"),
            ("'user'", "input"),
            ("'assistant'", "output"),
            ("'assistant'", "response"),
        ),
    ),
    Layout(
        "messages",
        ("messages[].role",),
        ("system", "messages[].content"),
        (("'system'", "system"), ("messages[].role", "messages[].content"),),
    ),
    Layout(
        "shared_dialogue",
        ("conversations[].from",),
        ("system", "conversations[].value"),
        (("'system'", "system"), ("conversations[].from", "conversations[].value"),),
    ),
)

#: Other names of the three roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields; ``[]`` marks an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    if isinstance(kind, StructType):
        dot = "." if prefix else ""
        return [p for f in kind.fields for p in field_paths(f.dataType, f"{prefix}{dot}{f.name}")]
    return [prefix]


def _present(path: str) -> Column:
    array, nested, field = path.partition("[].")
    if nested:
        return F.coalesce(F.exists(F.col(array), lambda x: x[field].isNotNull()), F.lit(False))
    return F.col(path).isNotNull()


def fingerprint(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """Hash of the known field paths that hold a value in a row.

    Paths that no layout names (ids, dates, scores) do not count.
    """
    known = {p for x in layouts for p in (*x.required, *x.optional)}
    paths = sorted(known & set(field_paths(df.schema)))
    held = [F.when(_present(p), F.lit(p)) for p in paths]
    return F.xxhash64(F.concat_ws(",", *held) if held else F.lit(""))


def _each(array: Column, turn, role: str, text: str | None) -> Column:
    return F.transform(array, lambda x: turn(x[role], x[text] if text else F.lit(None)))


def _turns(layout: Layout, have: set[str]) -> Column:
    """The layout's turns; a message without text is an empty one, an absent fixed turn is left out."""

    def turn(role: Column, text: Column) -> Column:
        named = F.coalesce(role.cast("string"), F.lit(""))
        for other, usual in ROLE_NAMES.items():
            named = F.when(named == other, usual).otherwise(named)
        return F.struct(named.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    parts = []
    for role, path in layout.turns:
        array, nested, field = path.partition("[].")
        if nested:
            parts.append(_each(F.col(array), turn, role.partition("[].")[2], field if path in have else None))
        elif role.startswith("'"):
            if path in have:
                said = turn(F.lit(role.strip("'")), F.col(path))
                parts.append(F.when(F.col(path).isNotNull(), F.array(said)).otherwise(F.slice(F.array(said), 1, 0)))
        else:
            column = lambda p: F.col(p) if p in have else F.lit(None)
            parts.append(F.array(turn(column(role), column(path))))
    return F.concat(*parts)


def _filled(layout: Layout, have: set[str]) -> Column:
    """How many of the layout's fields hold a value, 0 if a required one doesn't; required fields weigh most."""
    paths = sorted({*layout.required, *layout.optional} & have)
    n = sum((_present(p).cast("int") for p in paths), F.lit(100 if layout.required else 0))
    return F.when(_all(layout.required), n).otherwise(0)


def _all(paths: Sequence[str]) -> Column:
    held = F.lit(True)
    for path in paths:
        held = held & _present(path)
    return held


def canonical_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` (null: unknown) and ``turns``, an array of (role, text), null if unknown.

    Records of several layouts may share a table whose schema is the union of
    theirs. Where fields of several layouts are filled, the layout with the most
    filled fields counts, and one with required fields before one without; the
    other fields are ignored. No row is dropped. Input columns of the two names are replaced.
    """
    have = set(field_paths(records.schema))
    marked = records.withColumn("layout", F.lit(None).cast("string"))
    code = fingerprint(records, layouts)
    name, turns = F.lit(None).cast("string"), F.lit(None)
    usable = []
    for layout in layouts:
        if not set(layout.required) <= have or not {p for _, p in layout.turns} & have:
            continue
        usable.append(layout)
        optional = sorted(set(layout.optional) & have)
        texts = [
            ",".join(sorted({*layout.required, *some}))
            for n in range(len(optional) + 1)
            for some in combinations(optional, n)
        ]
        fits = F.lit(False)
        for text in texts:
            fits = fits | (code == F.xxhash64(F.lit(text)))
        name = F.when(fits & name.isNull(), F.lit(layout.name)).otherwise(name)
        turns = F.when(fits & turns.isNull(), _turns(layout, have)).otherwise(turns)
    filled = [_filled(x, have) for x in usable]
    most = F.greatest(F.lit(0), F.lit(0), *filled)
    best_name, best_turns = F.lit(None).cast("string"), F.lit(None)
    for layout, n in reversed(list(zip(usable, filled, strict=True))):
        best = (n > 0) & (n == most)
        best_name = F.when(best, F.lit(layout.name)).otherwise(best_name)
        best_turns = F.when(best, _turns(layout, have)).otherwise(best_turns)
    name, turns = F.coalesce(name, best_name), F.coalesce(turns, best_turns)
    kind = "array<struct<role:string,text:string>>"
    return marked.withColumns({"layout": name, "turns": turns.cast(kind)})


def escape(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|``, so no text holds a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(turns: Column) -> Column:
    """One text with every turn between control strings."""
    return F.array_join(
        F.transform(
            turns,
            lambda t: F.concat(
                F.lit(START),
                F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)),
                F.lit("\n"),
                escape(t["text"]),
                F.lit(END),
            ),
        ),
        "",
    )


def loss_mask(turns: Column) -> Column:
    """For each turn whether the loss covers its text: the assistant's turns."""
    return F.transform(turns, lambda t: t["role"] == "assistant")


def parse(formatted: Column) -> Column:
    """The turns read back from :func:`render`'s output."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(
        F.slice(blocks, F.lit(1), F.size(blocks) - 1),
        lambda b: F.struct(
            unescape(
                F.replace(
                    F.substring_index(F.substr(b, F.lit(len(START) + 1)), "\n", 1), F.lit(ROLE_BREAK), F.lit("\n")
                )
            ).alias("role"),
            unescape(F.substr(b, F.locate("\n", b) + 1)).alias("text"),
        ),
    )


def format_chats(records: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """One row per ``key``: ``formatted`` and ``loss_mask`` (one flag per turn).

    Records that share a key are put in the order of ``order``, ties by role
    and text, nulls first. Records of unknown layout add no turn; a key that
    has only such records gets an empty text.
    """
    place = F.col(order) if order else F.lit(0)
    turns = F.coalesce(F.col("turns"), F.array().cast("array<struct<role:string,text:string>>"))
    rows = canonical_turns(records).select(F.col(key), F.struct(place.alias("at"), turns.alias("turns")).alias("part"))
    whole = F.flatten(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["turns"]))
    joined = rows.groupBy(key).agg(whole.alias("turns"))
    return joined.select(key, render(F.col("turns")).alias("formatted"), loss_mask(F.col("turns")).alias("loss_mask"))
