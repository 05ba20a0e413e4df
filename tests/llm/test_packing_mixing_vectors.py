import os
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gensel.llm import mixing, packing, vectors


def check_plan(counts, capacity):
    """Every piece lies in one place, gapless from 0; returns the number of sequences."""
    placed = {}
    for run in packing.plan_packing(counts, capacity):
        for rank in range(run.first_rank, run.end_rank):
            turn, side = divmod(rank - run.first_rank, run.each)
            spot = (run.offset + side * run.length, run.length)
            placed.setdefault(run.first_sequence + turn, []).append(spot)
    for pieces in placed.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    found = {}
    for pieces in placed.values():
        for _, length in pieces:
            found[length] = found.get(length, 0) + 1
    assert found == {k: n for k, n in counts.items() if n}
    return len(placed)


def fewest(items, capacity):
    best = len(items)
    for order in set(permutations(items)):
        bins, room = 0, 0
        for x in order:
            if x > room:
                bins, room = bins + 1, capacity
            room -= x
        best = min(best, bins)
    return best


def test_packing_is_gapless_and_near_the_fewest_sequences():
    rng = np.random.default_rng(1)
    for _ in range(60):
        items = rng.integers(1, 11, 7).tolist()
        counts = {x: items.count(x) for x in items}
        assert fewest(items, 10) <= check_plan(counts, 10) <= fewest(items, 10) + 1
    counts = {int(k): int(n) for k, n in zip(*np.unique(rng.integers(1, 1025, 20_000), return_counts=True), strict=True)}
    least = sum(k * n for k, n in counts.items()) / 1024
    assert check_plan(counts, 1024) <= 1.01 * least + 1
    assert packing.plan_packing({}, 10) == []
    with pytest.raises(ValueError):
        packing.plan_packing({11: 1}, 10)


def test_dominating_sets_never_cost_a_sequence():
    rng = np.random.default_rng(2)
    for _ in range(80):
        items = rng.integers(1, 11, 7).tolist()
        rest = {x: items.count(x) for x in items}
        fixed = sum(times for times, _ in packing.dominating_sets(rest, 10))
        left = [x for x, n in rest.items() for _ in range(n)]
        assert fixed + (fewest(left, 10) if left else 0) == fewest(items, 10)


def test_sequences_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "a", "Hello wörld's  end \n\n 12", "word " * 50, "word " * 50, "x y " * 30]
    texts += ["one <|endoftext|> two<|endoftext|>", " " * 1_000_000 + "end", "<|im_start|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    pieces = packing.token_pieces(docs, f"{folder}/byte_bpe_50k.json", capacity=32, with_ids=True).cache()
    packed = packing.pack_pieces(pieces, ["doc_id", "piece"], 32).cache()
    assert pieces.where("array_contains(ids, 50256)").count() == 1
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for n, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        own = packed.where(F.col("doc_id") == n).orderBy("piece").collect()
        assert [i for r in own for i in r["ids"]] == ids
        assert [r["start"] for r in own] == list(np.cumsum([0] + [r["length"] for r in own[:-1]]))
        assert all(r["length"] == 32 for r in own[1:])
        assert own[0]["ids_crc32"] == zlib.crc32(np.array(own[0]["ids"], "<u4").tobytes())
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in packed.where("doc_id < 7").collect():
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
    assert sum(map(len, whole.values())) == pieces.agg(F.sum("length")).first()[0]
    assert packing.pack_pieces(pieces.limit(0), ["doc_id", "piece"], 32).count() == 0


def slow_targets(sizes, weights):
    capped = set()
    while True:
        rest = [i for i in range(len(sizes)) if i not in capped]
        left = sum(sizes) - sum(3 * sizes[i] for i in capped)
        share = {i: left * weights[i] / sum(weights[j] for j in rest) for i in rest}
        over = {i for i in rest if share[i] > 3 * sizes[i]}
        if not over:
            return [3 * sizes[i] if i in capped else share[i] for i in range(len(sizes))]
        capped |= over


def test_mix_meets_its_targets_and_repeats_exactly(spark):
    rng = np.random.default_rng(3)
    names = [None, "b", "é", "a", "hot"]
    of = rng.choice(5, 3000, p=[0.01, 0.05, 0.04, 0.2, 0.7])
    data = [(n, names[s], int(rng.integers(0, 400))) for n, s in enumerate(of)]
    docs = spark.createDataFrame(data, "key long, source string, size long")
    weights = mixing.repeating_weights(docs, (5, 2, 1))
    order = ["a", "b", "hot", "é", None]
    assert {r["source"]: r["weight"] for r in weights.collect()} == dict(zip(order, (5, 2, 1, 5, 2), strict=True))
    plan = {r["key"]: r for r in mixing.copy_plan(docs, weights).collect()}
    assert len(plan) == 3000 and all(0 <= r["copies"] <= 3 for r in plan.values())
    sizes = [sum(x[2] for x in data if x[1] == s) for s in order]
    for source, size, target in zip(order, sizes, slow_targets(sizes, [5, 2, 1, 5, 2]), strict=True):
        own = [x for x in data if x[1] == source]
        assert plan[own[0][0]]["target"] == pytest.approx(target)
        assert plan[own[0][0]]["source_size"] == size
        assert abs(sum(plan[x[0]]["copies"] * x[2] for x in own) - target) <= 450
    again = mixing.copy_plan(docs.repartition(7), weights).collect()
    assert {r["key"]: r["copies"] for r in again} == {k: r["copies"] for k, r in plan.items()}


def test_mix_of_odd_rows(spark):
    kind = "key long, source string, size long"
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    rows = [(1, "a", None), (1, "a", 0), (None, None, 5), (2, None, 5), (2, None, 5)]
    plan = mixing.copy_plan(spark.createDataFrame(rows, kind), weights).collect()
    assert {(r["key"], r["source"]): r["copies"] for r in plan} == {(1, "a"): 0, (None, None): 1, (2, None): 1}
    assert mixing.copy_plan(spark.createDataFrame([], kind), weights).count() == 0


def slow_nearest(data, k=5):
    good = {i: np.array(v, float) for i, v in data if v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in (i for i in good if i % 50 == 0):
        score = {i: v @ good[q] / np.linalg.norm(v) / np.linalg.norm(good[q]) for i, v in good.items() if i != q}
        out[q] = sorted(score, key=lambda i: (-round(score[i], 12), i))[:k]
    return out


def test_nearest_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    data = [(n, (centres[n % 20] + rng.normal(size=16)).tolist()) for n in range(3000)]
    data += [(3000 + n, data[7][1]) for n in range(1000)]  # a crowd of copies
    data += [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [None] * 16)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0, shard_rows=1000).collect()
    exact = slow_nearest(data)
    near = {q: [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in exact}
    assert {r["query_id"] for r in found} == set(exact)
    assert np.mean([len({*near[q]} & {*exact[q]}) / 5 for q in exact]) >= 0.95
    assert near[3000] == exact[3000] == [7, 3001, 3002, 3003, 3004]


def test_few_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [0.0, 1.0]), (50, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 0.0)]
    assert vectors.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
