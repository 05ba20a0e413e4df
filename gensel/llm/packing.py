"""Packs documents into sequences of fixed length with as few sequences as it can.

Only the number of pieces of each length matters for a packing, so the plan is
made on that histogram, whose size is bounded by the capacity. First, sets that
provably dominate every alternative are fixed (Martello and Toth): a pair that
fills a sequence exactly, a piece that nothing fits beside, and a piece with
room for one more together with the largest that fits. Best fit, longest first,
packs the rest. Then every piece finds its place by its rank among the pieces
of its length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gensel.llm.common import byte_letters, stored

#: How byte-level BPE vocabularies of this family split text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces that share one chunk when pieces of equal length are numbered.
CHUNK = 16_384


#: Tokens after which a task hands its pieces on.
TOKENS_HELD = 1_000_000

#: Spaces in a row that the fast encoder takes at most; a text with more goes to the slower one.
MANY_SPACES = 500_000


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Callable[[str], list[int]]:
    """Encodes like the tokenizer of ``definition``; its special strings are one token each."""
    import tiktoken
    from tokenizers import Tokenizer

    spec, letters = json.loads(definition), byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): n for t, n in spec["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    spaces = re.compile(rf"\s{{{MANY_SPACES}}}")

    def encode(text: str) -> list[int]:
        if len(text) >= MANY_SPACES and spaces.search(text):
            return Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all", disallowed_special=())

    return encode


def token_pieces(
    docs: DataFrame,
    vocabulary: str,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenizes whole texts and cuts those longer than ``capacity``.

    ``vocabulary`` is the local definition file of a byte-level BPE tokenizer. Returns ``key,
    piece, start, length, ids_crc32`` and, if asked for, ``ids``. A cut
    document's first piece takes what is left over. A null text counts as empty
    and gives the end token alone.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    columns = [key, "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, rows, held = _encoder(definition.value), [], 0
        for batch in batches:
            table = lambda rows, kind=batch["k"].dtype: pd.DataFrame(rows, columns=columns).astype({key: kind})
            for name, value in zip(batch["k"], batch["t"], strict=True):
                ids = np.array([*encode(value or ""), end_id], dtype="<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[a:b]
                    rows.append((name, n, a, b - a, zlib.crc32(part.tobytes()), *([part.view("<i4")] if with_ids else [])))
                held += len(ids)
                if held > TOKENS_HELD:
                    yield table(rows)
                    rows, held = [], 0
            yield table(rows)
            rows, held = [], 0

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInPandas(cut, schema)


class Run(NamedTuple):
    """Pieces of one length, by rank, that fill equal sequences: ``each`` of them side by side in every one."""

    length: int
    first_rank: int
    end_rank: int
    each: int
    first_sequence: int
    offset: int


def dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Takes every set that dominates all alternatives out of ``counts``; returns (times, {length: pieces})."""
    fixed: list[tuple[int, dict[int, int]]] = []

    def fix(a: int, b: int | None) -> None:
        times = counts[a] if b is None else counts[a] // 2 if a == b else min(counts[a], counts[b])
        fixed.append((times, {a: 1} if b is None else {a: 2} if a == b else {a: 1, b: 1}))
        for x in [a] if b is None else [a, b]:
            counts[x] -= times
            if not counts[x]:
                del counts[x]

    for a in sorted(counts, reverse=True):
        b = capacity - a
        if a == capacity:
            fix(a, None)
        elif a >= b and a in counts and b in counts and (a != b or counts[a] > 1):
            fix(a, b)
    for a in sorted(counts, reverse=True):
        while a in counts:
            others = sorted(x for x, n in counts.items() if x != a or n > 1)
            beside = [x for x in others if a + x <= capacity]
            if not beside:
                fix(a, None)
                continue
            least = others[0]
            second = least if counts[least] - (least == a) > 1 else others[1] if len(others) > 1 else capacity
            if a + least + second <= capacity:
                break
            fix(a, beside[-1])
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Best fit, longest first, for all pieces of a length at once; returns (times, {length: pieces})."""
    room: dict[int, list[tuple[int, dict[int, int]]]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = min((r for r in room if r >= length), default=None)
            if space is None:
                space, times, content = capacity, left, {}
            else:
                times, content = room[space].pop()
                if not room[space]:
                    del room[space]
            each = min(space // length, left)
            filled = min(times, left // each)
            if space < capacity and times > filled:
                room.setdefault(space, []).append((times - filled, content))
            room.setdefault(space - each * length, []).append((filled, content | {length: each}))
            left -= filled * each
    return [x for group in room.values() for x in group]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Run]:
    """The runs that place every piece; ``counts`` has the number of pieces by length."""
    rest = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in rest):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    used, runs, sequence = dict.fromkeys(rest, 0), [], 0
    for times, content in [*dominating_sets(rest, capacity), *best_fit(rest, capacity)]:
        offset = 0
        for length, each in content.items():
            runs.append(Run(length, used[length], used[length] + times * each, each, sequence, offset))
            used[length] += times * each
            offset += each * length
        sequence += times
    return runs


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``pieces`` needs ``length`` and is read several times, so pass a stored
    table. ``order`` names columns that tell pieces apart; rows equal in them are
    copies and get places of their own. Input columns of the two new names are
    replaced. No piece is dropped.
    """
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    total = sum(counts.values())
    runs = plan_packing(counts, capacity)
    names = ["_length", "_from", "_to", "_each", "_sequence", "_offset"]
    table = spark.createDataFrame([tuple(map(int, r)) for r in runs], ", ".join(f"{n} long" for n in names))
    dealt = pieces.drop("sequence_id", "offset").withColumn(
        "_chunk", F.pmod(F.xxhash64(*order), F.lit(max(1, -(-total // CHUNK))))
    )
    by_chunk = dealt.groupBy("length", "_chunk").agg(F.count("*").alias("_n"))
    before = by_chunk.select(
        F.col("length").alias("_l"),
        F.col("_chunk").alias("_c"),
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_chunk")) - F.col("_n")).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy("length", "_chunk").orderBy(*order)) - 1
    ranked = dealt.withColumn("_within", within)
    ranked = ranked.join(before, (ranked["length"] == before["_l"]) & (ranked["_chunk"] == before["_c"]))
    ranked = ranked.withColumn("_rank", F.col("_within") + F.col("_before"))
    place = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    at = F.col("_rank") - F.col("_from")
    # The plan's rows are bounded by the capacity, whatever the number of pieces.
    return (
        ranked.join(F.broadcast(table), place)
        .withColumn("sequence_id", F.col("_sequence") + F.floor(at / F.col("_each")))
        .withColumn("offset", F.col("_offset") + at % F.col("_each") * F.col("length"))
        .drop("_chunk", "_within", "_l", "_c", "_before", "_rank", *names)
    )


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """Tokenizes, cuts and packs; one row per piece (see :func:`token_pieces` and :func:`pack_pieces`)."""
    capacity = settings.get("capacity", 1024)
    pieces = stored(token_pieces(docs, vocabulary, key, text, **settings), "pieces")
    return pack_pieces(pieces, [key, "piece", "ids_crc32"], capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
