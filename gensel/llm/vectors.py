"""Approximate nearest neighbours by cosine: a hierarchical small-world graph for each shard.

A shard's graph is kept as flat arrays of neighbours, one per layer. Every
query descends through the layers of every shard, and the shards' results are
merged. Equal vectors are one node, so masses of copies don't close a part of
the graph off.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gensel.llm.common import stored


class Graph(NamedTuple):
    """``layers``, top first: (nodes, neighbours), neighbours being rows of positions in nodes, -1 for none."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]
    ids: list[np.ndarray]


def _neighbours(unit: np.ndarray, degree: int) -> np.ndarray:
    """Each node's links: near nodes, leaving out those closer to an already chosen one, then the nearest left."""
    n = len(unit)
    width = min(3 * degree, n - 1)
    if width < 1:
        return np.full((n, 1), -1, np.int32)
    near = np.empty((n, width), np.int32)
    for at in range(0, n, 1024):
        close = unit[at : at + 1024] @ unit.T
        close[np.arange(len(close)), np.arange(at, at + len(close))] = -np.inf
        part = np.argpartition(-close, width - 1, axis=1)[:, :width]
        order = np.argsort(-np.take_along_axis(close, part, 1), axis=1, kind="stable")
        near[at : at + 1024] = np.take_along_axis(part, order, 1)
    out = np.full((n, 2 * degree), -1, np.int32)
    for at in range(0, n, 512):
        mine = near[at : at + 512]
        to = unit[mine]
        own = np.einsum("nd,nkd->nk", unit[at : at + 512], to)
        among = to @ to.transpose(0, 2, 1)
        keep = np.zeros(mine.shape, bool)
        for k in range(width):
            nearer = (keep[:, :k] & (among[:, k, :k] > own[:, k, None])).any(axis=1) if k else np.zeros(len(mine), bool)
            keep[:, k] = ~nearer
        rank = np.argsort(~keep, axis=1, kind="stable")[:, :degree]
        chosen = np.take_along_axis(mine, rank, 1)
        out[at : at + 512, : chosen.shape[1]] = chosen
    # Links back, so that every node can be reached.
    source = np.repeat(np.arange(n), min(degree, width))
    target = out[:, : min(degree, width)].ravel()
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    fits = place < degree
    out[target[fits], degree + place[fits]] = source[fits]
    return out


def build_graph(ids: np.ndarray, vectors: np.ndarray, degree: int = 16, copies: int = 6, seed: int = 5) -> Graph:
    """The graph over the distinct vectors; each keeps its ``copies`` smallest ids."""
    order = np.argsort(ids, kind="stable")
    nodes, inverse = np.unique(vectors[order], axis=0, return_inverse=True)
    inverse = inverse.ravel()
    by_node = np.argsort(inverse, kind="stable")
    groups = np.split(ids[order][by_node], np.flatnonzero(np.diff(inverse[by_node])) + 1)
    unit = nodes / np.linalg.norm(nodes, axis=1, keepdims=True)
    level = np.floor(-np.log(1 - np.random.default_rng(seed).random(len(nodes))) / np.log(degree)).astype(int)
    layers = []
    for at in range(level.max(), -1, -1):
        members = np.flatnonzero(level >= at).astype(np.int32)
        layers.append((members, _neighbours(unit[members], degree)))
    return Graph(nodes, layers, [g[:copies] for g in groups])


def search(graph: Graph, queries: np.ndarray, width: int = 64) -> np.ndarray:
    """The nodes found nearest to each query, best first, -1 for none."""
    unit = graph.vectors / np.linalg.norm(graph.vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    rows = np.arange(len(asked))
    entry = np.repeat(graph.layers[0][0][:1], len(asked))[:, None]
    for depth, (members, links) in enumerate(graph.layers):
        beam = width if depth == len(graph.layers) - 1 else 4
        place = np.full(len(unit), -1)
        place[members] = np.arange(len(members))
        best = place[entry]
        seen = np.zeros((len(asked), len(members) + 1), bool)
        seen[:, -1] = True
        score = np.einsum("qd,qkd->qk", asked, unit[members[best]])
        score[best < 0] = -np.inf
        seen[rows[:, None], best] = True
        done = best < 0
        while True:
            open_ = np.where(done, -np.inf, score)
            pick = open_.argmax(axis=1)
            busy = np.flatnonzero(np.isfinite(open_[rows, pick]))
            if not len(busy):
                break
            done[busy, pick[busy]] = True
            near = np.sort(links[best[busy, pick[busy]]], axis=1)
            fresh = ~seen[busy[:, None], near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[busy[:, None], near] = True
            gain = np.where(fresh, np.einsum("qd,qkd->qk", asked[busy], unit[members[near]]), -np.inf)
            pad = [(0, 0), (0, near.shape[1])]
            best, score = np.pad(best, pad, constant_values=-1), np.pad(score, pad, constant_values=-np.inf)
            done = np.pad(done, pad, constant_values=True)
            best[busy, -near.shape[1] :] = near
            score[busy, -near.shape[1] :] = gain
            done[busy, -near.shape[1] :] = ~np.isfinite(gain)
            top = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            best, score, done = (np.take_along_axis(x, top, 1) for x in (best, score, done))
        entry = np.where(np.isfinite(score), members[best], -1)
        entry[:, 0] = np.where(entry[:, 0] < 0, members[0], entry[:, 0])
        entry = entry if depth == len(graph.layers) - 1 else entry[:, :1]
    return entry


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    shard_rows: int = 8192,
    width: int = 160,
) -> DataFrame:
    """``query_id, rank, key, score`` of each query's ``k`` nearest other rows; ties go to the smaller key.

    Vectors that are null, zero or hold a null or non-finite number take no
    part; vectors of different lengths never meet. ``score`` is the cosine in
    double precision. Rows that share a key count as one row's copies.
    """
    usable = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    usable = stored(usable.where(F.col("id").isNotNull() & _usable(F.col("v"))).withColumn("dim", F.size("v")), "vectors")
    n, asked = usable.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-asked // 1024))

    def index(frame: pd.DataFrame) -> pd.DataFrame:
        graph = build_graph(frame["id"].to_numpy(), np.stack(frame["v"].to_numpy()), copies=k + 1)
        return pd.DataFrame({"dim": [frame["dim"].iloc[0]], "graph": [pickle.dumps(graph)]})

    def bundle(frame: pd.DataFrame) -> pd.DataFrame:
        asked = pickle.dumps((frame["id"].to_numpy(), np.stack(frame["v"].to_numpy())))
        return pd.DataFrame({"dim": [frame["dim"].iloc[0]], "queries": [asked]})

    def meet(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for stored_graph, queries in zip(frame["graph"], frame["queries"], strict=True):
                graph, (names, asked) = pickle.loads(stored_graph), pickle.loads(queries)
                rows = []
                for name, own, nodes in zip(names, asked, search(graph, asked, width), strict=True):
                    nodes = nodes[nodes >= 0]
                    at = graph.vectors[nodes]
                    score = (at * own).sum(axis=1) / (np.sqrt((at * at).sum(axis=1)) * np.sqrt((own * own).sum()))
                    near = [(-s, i) for s, node in zip(score, nodes, strict=True) for i in graph.ids[node] if i != name]
                    rows += [(name, i, -s) for s, i in sorted(near)[:k]]
                yield pd.DataFrame(rows, columns=["query_id", "id", "score"])

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).alias("part")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("part")
    graphs = stored(usable.groupBy("dim", shard).applyInPandas(index, "dim int, graph binary"), "graphs")
    queries = stored(usable.where("q").groupBy("dim", block).applyInPandas(bundle, "dim int, queries binary"), "queries")
    found = graphs.join(queries, "dim").repartition(max(1, shards * blocks)).mapInPandas(
        meet, "query_id long, id long, score double"
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
