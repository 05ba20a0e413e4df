"""The prefix trie of conversations: how much of their turns they share from the start.

Every turn gets an id from its role and text, and conversations are sorted by
their sequences of ids, so those under one node stand together. They are dealt
to shards by range. A shard sorts its part as padded matrices of turn ids; where
a column first differs from the row above, nodes start, and each depth is summed
up from start to start. All sums go by conversation, so a node that reaches
across shards is the sum of its parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gensel.llm.common import stored

#: Columns of a padded matrix. Deeper turns go to further matrices, which only hold the rows that reach them.
BAND = 32

SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


class Paths:
    """Conversations of one shard in order; ``shared`` and ``shared_after`` count the turns in common with the neighbours."""

    def __init__(self, names: np.ndarray, paths: list, sizes: list, before: int, after: int):
        length = np.array([len(s) for s in sizes], np.int64)
        first = np.cumsum(length) - length
        self.hashes = np.concatenate([np.zeros(0, np.int64), *paths]).reshape(-1, 2)
        self.ids = self._numbered()
        order = np.argsort(names, kind="stable")
        for at in reversed(range(0, int(length.max(initial=0)), BAND)):
            deep = length[order] > at
            rows = order[deep]
            matrix = self._padded(first[rows], length[rows], at)
            order = np.concatenate([order[~deep], rows[np.lexsort(matrix.T[::-1])]])
        self.names, self.first, self.length = names[order], first[order], length[order]
        self.shared = self._shared(before)
        self.shared_after = np.append(self.shared[1:], after)
        # Text bytes up to every turn; turn d of a row is at first + d - 1.
        self.bytes = np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])

    def _numbered(self) -> np.ndarray:
        """Numbers from 1 for the distinct turns, in the order of their hashes; 0 pads."""
        order = np.lexsort(self.hashes.T[::-1])
        new = np.ones(len(order), np.int64)
        new[1:] = (np.diff(self.hashes[order], axis=0) != 0).any(axis=1)
        ids = np.empty(len(order), np.int64)
        ids[order] = np.cumsum(new)
        return ids

    def _padded(self, first: np.ndarray, length: np.ndarray, at: int) -> np.ndarray:
        turn = at + np.arange(BAND)
        inside = turn < length[:, None]
        matrix = np.zeros(inside.shape, np.int64)
        matrix[inside] = self.ids[(first[:, None] + turn)[inside]]
        return matrix

    def _shared(self, before: int) -> np.ndarray:
        """Leading turns that each row has in common with the one above."""
        shared = np.zeros(len(self.names), np.int64)
        rows = np.arange(1, len(self.names))
        at = 0
        while len(rows := rows[(self.length[rows] > at) & (self.length[rows - 1] > at)]):
            here, above = (self._padded(self.first[r], self.length[r], at) for r in (rows, rows - 1))
            changed = np.logical_or.accumulate((here != above) | (here == 0), axis=1)
            shared[rows] += (~changed).sum(axis=1)
            rows, at = rows[~changed[:, -1]], at + BAND
        shared[:1] = before
        return shared

    def keys(self, row: int, depth: int) -> list[bytes]:
        """A name for each of the row's nodes down to ``depth`` that is the same in every shard."""
        digest, found = hashlib.md5(usedforsecurity=False), []
        for turn in range(depth + 1):
            if turn:
                digest.update(self.hashes[self.first[row] + turn - 1].tobytes())
            found.append(digest.copy().digest())
        return found

    def nodes(self) -> Iterator[pd.DataFrame]:
        """All nodes by depth. Those that reach into other shards have a ``key`` and carry the ids of ``ends`` as text."""
        last = len(self.names) - 1
        from_left, to_right = self.keys(0, self.shared[0]), self.keys(last, self.shared_after[last])
        leaf = self.length > self.shared_after
        active, parent_of = np.arange(len(self.names)), np.zeros(len(self.names), np.int64)
        parents, parent_keys = np.full(1, None, object), np.full(1, None, object)
        depth = 0
        while len(active):
            new = self.shared[active] < depth
            new[0] = True
            start = np.flatnonzero(new)
            n = np.diff(np.append(start, len(active)))
            repeated = np.maximum(self.shared[active] + 1 - max(depth, 1), 0)
            own = self.first[active] + max(depth, 1) - 1
            saved = self.bytes[np.where(repeated > 0, own + repeated, 0)] - self.bytes[np.where(repeated > 0, own, 0)]
            ended = self.length[active] == depth
            children = ~ended & (self.shared[active] <= depth)
            smallest = np.minimum.reduceat(self.names[active], start)
            keys = np.full(len(start), None, object)
            if depth < len(from_left) and active[0] == 0:
                keys[0] = from_left[depth]
            if depth < len(to_right) and active[-1] == last:
                keys[-1] = to_right[depth]
            n_ended = np.add.reduceat(ended.astype(np.int64), start)
            ends = [",".join(map(str, self.names[active[a : a + k]])) for a, k in zip(start, n_ended, strict=True)]
            ends = [e if key else _sha(e) for e, key in zip(ends, keys, strict=True)]
            up = parent_of[active[start]]
            sums = [n, *(np.add.reduceat(x.astype(np.int64), start) for x in (children, leaf[active], saved))]
            yield pd.DataFrame(
                {"conv": smallest, "depth": depth, "parent": parents[up], "parent_key": parent_keys[up], "key": keys}
                | dict(zip(SUMS, sums, strict=True))
                | {"ends": ends}
            )
            parents = np.where([key is None for key in keys], smallest.astype(object), None)
            parent_keys = keys
            parent_of[active] = np.cumsum(new) - 1
            depth += 1
            active = active[self.length[active] >= depth]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 over the parts of each key's list, which arrive in order; no list is held whole."""
    key, digest = None, None
    for batch in batches:
        done = []
        for name, part in zip(batch["key"], batch["ends"], strict=True):
            if name != key:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = name, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pd.DataFrame(done, columns=["key", "ends"])
    if digest:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends"])


def _in_common(a: str, b: str) -> Column:
    """Leading turns that two paths, each of two hashes a turn, have in common; -1 if one is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)
    same = F.when(differs == 0, F.size(a)).otherwise(differs - 1)
    return F.coalesce(F.floor(same / 2), F.lit(-1)).cast("long")


def _sorted_shards(turns: DataFrame, others: DataFrame | None, shard_turns: int) -> DataFrame:
    """``conv, path, sizes`` and the number of the shard, whose order is that of the paths."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = F.xxhash64(role, text).alias("a"), F.xxhash64(text, F.lit(7), role).alias("b")
    turn = F.struct("turn", *hashes, F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv", turn.alias("t"))
    if others is not None:
        rows = rows.unionByName(others.select("conv", F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    rows = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("t"))
    path = F.flatten(F.transform("t", lambda t: F.array(t["a"], t["b"])))
    rows = stored(rows.select("conv", path.alias("path"), F.col("t.size").alias("sizes")), "turn-ids")
    total = rows.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = rows.repartitionByRange(total // shard_turns + 1, "path", "conv")
    return stored(shards.withColumn("shard", F.spark_partition_id()), "sorted-turn-ids")


def prefix_trie(
    turns: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    others: DataFrame | None = None,
    shard_turns: int = 1_000_000,
) -> DataFrame:
    """One row for every distinct sequence of first turns; the root is the empty one.

    ``turns`` has a row a turn, with an integer ``conv``; ``others`` may name, in
    a column of that name, conversations that have no turns. A node's members are
    the conversations that start with its turns. Returns ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``, the parent's (null for the root);
    ``n_convs``; ``n_children``; ``n_leaves``, childless nodes in its subtree;
    ``saved_tokens``, the UTF-8 bytes of text that need not be computed again if
    every node of its subtree is computed once; and ``ends_sha256``, the digest of
    the comma-joined ids of members that end here.

    A null role or text counts as empty, a null turn comes first, and turns of
    equal number stand in an order fixed by their content, repeated rows
    included. Rows without a conversation id belong to none and are left out. No
    conversation gives no node. ``shard_turns`` bounds what one task sorts, but
    for a single conversation that is longer.
    """
    columns = {conv: "conv", turn: "turn", role: "role", text: "text"}
    turns = turns.select(*[F.col(old).alias(new) for old, new in columns.items()])
    others = None if others is None else others.select(F.col(conv).alias("conv"))
    shards = _sorted_shards(turns, others, shard_turns)
    # One row a shard; only the numbers of turns in common with its neighbours go on to the tasks.
    edges = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    beside = Window.orderBy("shard")
    edges = edges.withColumns({"left": F.lag("high").over(beside), "right": F.lead("low").over(beside)})
    edges = edges.select("shard", _in_common("left", "low").alias("before"), _in_common("high", "right").alias("after"))

    def nodes(frame: pd.DataFrame) -> pd.DataFrame:
        before, after, shard = (int(frame[c].iloc[0]) for c in ("before", "after", "shard"))
        paths = Paths(frame["conv"].to_numpy(np.int64), list(frame["path"]), list(frame["sizes"]), before, after)
        return pd.concat(list(paths.nodes())).assign(shard=shard)

    sums = ", ".join(f"{c} long" for c in SUMS)
    schema = f"conv long, depth long, parent long, parent_key binary, key binary, {sums}, ends string, shard int"
    found = stored(shards.join(edges, "shard").groupBy("shard").applyInPandas(nodes, schema), "trie-nodes")

    parts = found.where("key is not null")
    lists = parts.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = lists.mapInPandas(_digests, "key binary, ends string")
    merged = parts.groupBy("key").agg(
        F.min("conv").alias("conv"),
        *[F.first(c).alias(c) for c in ("depth", "parent_key")],
        *[F.sum(c).alias(c) for c in SUMS],
    )
    merged = stored(merged.join(digests, "key", "left").fillna(_sha(""), ["ends"]), "merged-nodes")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv").alias("parent"))
    kept = ["conv", "depth", "parent_key", *SUMS, "ends"]
    below = found.where("key is null and parent_key is not null").select(*kept).unionByName(merged.select(*kept))
    whole = found.where("key is null and parent_key is null")
    return whole.unionByName(below.join(above, "parent_key", "left"), allowMissingColumns=True).select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        *SUMS,
        F.col("ends").alias("ends_sha256"),
    )
