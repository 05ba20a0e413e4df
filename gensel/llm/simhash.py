"""Near-duplicate documents by SimHash.

Two 64-bit fingerprints that differ in at most three bits share at least five
of their eight bytes, in the same positions. An inverted index finds such
pairs. An index entry joins three positional bytes, since a single byte would
list one in 256 fingerprints: the triples within bytes 0-3 and within bytes
4-7 suffice, as any five of eight positions put three into one half. Every
pair that meets in an entry has its shared positional bytes counted, needs five
of them, and is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gensel.llm.common import stored

TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]

#: Fingerprints compared with each other in one block; larger entries are dealt out as pairs of blocks.
BLOCK = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if it is set in over half the shingles' XXH64 (seed 42).

    Words are separated by ASCII white space, A-Z are lower-cased. Fewer words
    than ``shingle`` make one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for at in range(0, total, 65_536):
        part = words[at : at + 65_536 + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle)), strict=False) if total > 1 else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(run), 42) for run in runs])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Adds the column ``fingerprint``, replacing an input column of that name."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text)))


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    differ = a ^ b
    shared = (differ[..., None].view(np.uint8) == 0).sum(axis=-1)
    return (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is linked within one index entry, one fewer than members per group."""
    left, links = np.arange(len(prints)), []
    while len(left):
        first, left = left[0], left[1:]
        edge = np.array([first])
        while len(edge) and len(left):
            hit = np.zeros(len(left), bool)
            for at in range(0, len(edge), 64):
                hit |= _linked(prints[edge[at : at + 64], None], prints[None, left], max_bits).any(axis=0)
            edge, left = left[hit], left[~hit]
            links.append((np.full(len(edge), nodes[first]), nodes[edge]))
    return links


def _entry_links(max_bits: int):
    """Links within the entries of a partition that is sorted by entry."""

    def within(frame: pd.DataFrame) -> pd.DataFrame:
        entry = frame[["entry", "block"]].to_numpy()
        prints = frame["fingerprint"].to_numpy().astype(np.int64).view(np.uint64)
        nodes = frame["node"].to_numpy()
        new = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[new, len(frame)])
        links = []
        small = np.repeat(sizes <= 16, sizes)
        group = np.repeat(np.arange(len(new)), sizes)
        for apart in range(1, 16):
            i = np.flatnonzero(small[:-apart] & (group[:-apart] == group[apart:]))
            i = i[_linked(prints[i], prints[i + apart], max_bits)]
            links.append((nodes[i], nodes[i + apart]))
        for start, size in zip(new[sizes > 16], sizes[sizes > 16], strict=True):
            links += _spanning_links(prints[start : start + size], nodes[start : start + size], max_bits)
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).query("a != b").drop_duplicates()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = frame.iloc[-1]
            tail = ((frame["entry"] == last["entry"]) & (frame["block"] == last["block"])).to_numpy()
            held = frame[tail]
            if not tail.all():
                yield within(frame[~tail])
        if held is not None and len(held):
            yield within(held)

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``max_bits`` (3 or fewer) bits.

    ``prints`` has distinct ``fingerprint`` values and their ``node``. Only
    links that keep each group of one index entry connected are returned, not
    all its pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees links of at most 3 bits")
    byte = lambda n: F.shiftrightunsigned("fingerprint", 56 - 8 * n).bitwiseAND(255)
    entries = [
        (byte(a) * 65536 + byte(b) * 256 + byte(c) + F.lit(n << 24)).cast("long") for n, (a, b, c) in enumerate(TRIPLES)
    ]
    listed = prints.select("fingerprint", "node", F.explode(F.array(*entries)).alias("entry"))
    large = listed.groupBy("entry").count().where(F.col("count") > BLOCK)
    large = large.select("entry", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
    )
    dealt = listed.join(large, "entry", "left").select(
        "fingerprint",
        "node",
        "entry",
        F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pairs)).alias("block"),
    )
    sorted_ = dealt.repartition("entry", "block").sortWithinPartitions("entry", "block")
    return sorted_.mapInPandas(_entry_links(max_bits), "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``: the smallest node it is connected to.

    Alternates two steps until nothing changes: every larger neighbour of a
    node, then every smaller one, is linked to the node's smallest neighbour.
    """
    links, before = stored(links.select("a", "b").where("a < b").distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        least = links.groupBy("b").agg(F.min("a").alias("m"))
        up = links.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b")).where("a < b")
        links = up.unionByName(least.select(F.col("m").alias("a"), "b")).distinct()
        links = stored(links, "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("component"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row: the smallest key reachable over links.

    ``key`` is an integer column. Equal fingerprints are linked, so empty and
    null texts form one group. Rows that repeat a key count as one document. A
    null key gets a component only through other rows of its fingerprint.
    """
    marked = stored(with_fingerprint(docs.select(key, text), text, shingle).select(key, "fingerprint"), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min(key).cast("long").alias("node")), "distinct-fingerprints")
    found = components(fingerprint_links(prints.where("node is not null"), max_bits))
    groups = prints.join(found, "node", "left").select(
        F.col("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(groups, "fingerprint").select(key, "fingerprint", "component_id")
