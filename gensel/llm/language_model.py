"""Scores texts with a hierarchical Pitman-Yor language model.

A restaurant stands for the two words before a word; its customers are the
words seen there. Its parent is the restaurant of the nearer word alone, whose
parent in turn is the root that all share. Gibbs sampling seats the customers,
and the probabilities of several seatings are averaged.

Every task holds the restaurants of some nearer words, with all that stands
before these, and both seats and scores there. A word that makes up more than
a task's share of the text has its restaurants split by the word that follows.
What crosses tasks travels as sums: each word's tables on their way to the
root, and the customers and tables of split restaurants.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gensel.llm.common import stored

#: The end of a text; no word holds it.
END = b"\n"
_END_CODE = np.uint64(xxhash.xxh64_intdigest(END))

NO_NAMES = np.zeros(0, np.uint64)

#: Tokens that are dealt out together.
CHUNK = 2_000_000

#: Words that travel as a short number instead of their hash: the most frequent ones.
COMMON = 2**18

#: Sums of logarithms travel as whole multiples of these.
BASE_UNIT, SCORE_UNIT = 2.0**-32, 2.0**-20

DISCOUNT, STRENGTH = 0.5, 1.0


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words with an end after every text, and the length of each text."""
    codes, lengths = [], []
    for text in texts:
        words = (text or "").encode("utf-8", "replace").lower().split()
        words.append(END)
        codes += map(xxhash.xxh64_intdigest, words)
        lengths.append(len(words))
    return np.array(codes, np.uint64), np.array(lengths, np.int64)


def _mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One hash of two."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b, np.uint64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _packed(*arrays: np.ndarray) -> bytes:
    """Compressed arrays; bytes of equal weight stand together."""
    planes = [(a.dtype.str, a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()) for a in arrays]
    return zstandard.ZstdCompressor(level=3).compress(pickle.dumps(planes))


def _unpacked(data: bytes) -> list[np.ndarray]:
    planes = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return [
        np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
        for kind, p in planes
    ]


def _short(names: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Each name's place among the common ones, or the name itself."""
    if not len(common):
        return names
    order = np.argsort(common)
    at = order[np.minimum(np.searchsorted(common, names, sorter=order), len(common) - 1)]
    return np.where(common[at] == names, at.astype(np.uint64), names)


def _task_of(near: np.ndarray, last: np.ndarray, tasks: int, split: dict[int, int]) -> np.ndarray:
    """The task that holds each word's restaurants."""
    place = _mix(near, 0)
    for word, parts in split.items():
        at = np.flatnonzero(near == np.uint64(word))
        place[at] = _mix(near[at], 1 + _mix(last[at], 7) % np.uint64(parts))
    return (place % np.uint64(tasks)).astype(np.int64)


def _deal(
    codes: np.ndarray,
    lengths: np.ndarray,
    learn: np.ndarray,
    tasks: int,
    split: dict[int, int],
    common: np.ndarray = NO_NAMES,
) -> Iterator[tuple[int, bytes]]:
    """``(task, data)`` for every task that has words of these texts."""
    near = np.concatenate([[_END_CODE], codes[:-1]])
    row = np.repeat(np.arange(len(lengths), dtype=np.uint32) * 2 + learn.astype(np.uint32), lengths)
    names, last = np.unique(codes, return_inverse=True)
    names = _short(names, common)
    order = np.argsort(names)
    names, last = names[order], np.argsort(order)[last]
    seen = np.bincount(last, row & 1, len(names)).astype(np.uint32)
    task = _task_of(near, codes, tasks, split)
    words = (near >> np.uint64(42) << np.uint64(22)) | (codes >> np.uint64(42))
    order = np.argsort((task.astype(np.uint64) << np.uint64(44)) | words)  # equal words together, for the compressor
    ends = np.searchsorted(task[order], np.arange(tasks + 1))
    last = last.astype(np.uint32)
    first = last[-1]  # texts begin after two ends
    near = np.append(first, last[:-1])
    far = np.append(first, near[:-1])
    far[np.cumsum(lengths) - lengths] = first
    place = np.zeros(len(names), np.uint32)
    total = np.array([seen.sum()], np.int64)
    for t in np.flatnonzero(np.diff(ends)):
        at = order[ends[t] : ends[t + 1]]
        parts = [x[at] for x in (far, near, last)]
        used = np.unique(np.concatenate(parts))
        place[used] = np.arange(len(used))
        steps = np.diff(names[used], prepend=np.uint64(0))  # names ascend; their steps are shorter
        yield t, _packed(steps, seen[used], total, *[place[x] for x in parts], row[at])


def seat(customers: np.ndarray, others: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Seats all customers of each dish anew; returns its number of tables.

    ``others`` counts the tables of the restaurant's other dishes and ``chance``
    is the dish's probability in the parent. The first customers sit down one by
    one, later ones in groups of an eighth of those seated.
    """
    tables, seated = np.minimum(customers, 1).astype(float), np.ones(len(customers), np.int64)
    active = np.flatnonzero(customers > 1)
    while len(active):
        n, t = seated[active], tables[active]
        group = np.minimum(customers[active] - n, np.maximum(1, n // 8))
        new = (STRENGTH + DISCOUNT * (others[active] + t)) * chance[active]
        tables[active] += rng.binomial(group, new / (new + n - DISCOUNT * t))
        seated[active] += group
        active = active[seated[active] < customers[active]]
    return tables


class Level(NamedTuple):
    """The dishes of one level: each one's restaurant, and for every restaurant its name and number of parts."""

    place: np.ndarray
    names: np.ndarray
    parts: np.ndarray

    def sums(self, x: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, x, len(self.names))

    def chance(self, customers, tables, parent, totals=None) -> np.ndarray:
        """Each dish's probability, given those in the parent; ``totals`` are customers and tables of split restaurants."""
        guests, taken = self.sums(customers), self.sums(tables)
        if totals is not None:
            guests[self.parts > 1], taken[self.parts > 1] = totals
        else:  # words are dealt out evenly, so one part stands for the others
            guests, taken = guests * self.parts, taken * self.parts
        back = (STRENGTH + DISCOUNT * taken) / (STRENGTH + guests)
        return (customers - DISCOUNT * tables) / (STRENGTH + guests)[self.place] + back[self.place] * parent

    def seat(self, customers, tables, parent, rng) -> np.ndarray:
        return seat(customers, (self.sums(tables) * self.parts)[self.place] - tables, parent, rng)


class Restaurants:
    """All restaurants of one task, seated with each word's share of the text as its chance in the root."""

    def __init__(
        self, task: int, data: list[bytes], split: dict[int, int], common: np.ndarray = NO_NAMES, turns: int = 2
    ):
        names, seen, total, tokens, rows, size = [], [], 0, [], [], 0
        for part in data:
            steps, n, all_seen, *places, row = _unpacked(part)
            own = np.cumsum(steps, dtype=np.uint64)
            short = np.searchsorted(own, len(common))
            own[:short] = common[own[:short].astype(np.int64)]
            tokens.append(np.stack(places).astype(np.int64) + size)
            names.append(own)
            seen.append(n)
            rows.append(row)
            total, size = total + int(all_seen[0]), size + len(own)
        words, same = np.unique(np.concatenate(names), return_inverse=True)
        share = (np.bincount(same, np.concatenate(seen), len(words)) + 0.5) / (total + 0.5 * len(words) + 1)
        far, near, last = same[np.concatenate(tokens, axis=1)]
        self.rows, self.rng = rows, np.random.default_rng([3, task])
        learn = np.concatenate(rows) & 1
        size = np.int64(len(words))
        # Pairs get numbers of their own, so three words fit into one integer.
        pairs, pair = np.unique(near * size + last, return_inverse=True)
        runs, self.run = np.unique(pair * size + far, return_inverse=True)
        self.customers = np.bincount(self.run, learn, len(runs)).astype(np.int64)
        self.up, before = runs // size, runs % size
        after, self.word = pairs // size, pairs % size
        parts = np.ones(len(words), np.int64)
        for word, n in split.items():
            parts[words == np.uint64(word)] = n
        contexts, place = np.unique(after[self.up] * size + before, return_inverse=True)
        self.long = Level(place, _mix(words[contexts // size], words[contexts % size]), parts[contexts // size])
        contexts, place = np.unique(after, return_inverse=True)
        self.short = Level(place, _mix(words[contexts], 5), parts[contexts])
        used, self.word = np.unique(self.word, return_inverse=True)
        self.words = words[used]
        self.tables = np.minimum(self.customers, 1).astype(float)
        self.guests = np.bincount(self.up, self.tables, len(pairs)).astype(np.int64)
        self.taken = np.minimum(self.guests, 1).astype(float)
        for _ in range(turns):
            self.turn(share[used][self.word])

    def turn(self, root: np.ndarray, whole_only: bool = False) -> None:
        """Seats everybody once more, or only those in restaurants that are not split."""
        parent = self.short.chance(self.guests, self.taken, root)
        new = self.long.seat(self.customers, self.tables, parent[self.up], self.rng)
        keep = whole_only & (self.long.parts > 1)[self.long.place]
        self.tables = np.where(keep, self.tables, new)
        self.guests = np.bincount(self.up, self.tables, len(self.guests)).astype(np.int64)
        new = self.short.seat(self.guests, self.taken, root, self.rng)
        keep = whole_only & (self.short.parts > 1)[self.short.place]
        self.taken = np.where(keep, self.taken, new)

    def sums(self) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """(word, times seen, tables) and (split restaurant, customers, tables)."""
        seen = np.bincount(self.word, np.bincount(self.up, self.customers, len(self.word)), len(self.words))
        words = [self.words, seen, np.bincount(self.word, self.taken, len(self.words))]
        split = []
        for level, n, t in ((self.long, self.customers, self.tables), (self.short, self.guests, self.taken)):
            at = level.parts > 1
            split.append((level.names[at], level.sums(n)[at], level.sums(t)[at]))
        return words, [np.concatenate(x) for x in zip(*split, strict=True)]

    def chances(self, root: np.ndarray, split: np.ndarray, samples: int = 3) -> np.ndarray:
        """Probability of each run's last word, averaged over seatings; ``root`` has a chance for each word."""
        root, total = root[self.word], np.zeros(len(self.customers))
        at = int((self.long.parts > 1).sum())
        for _ in range(samples):
            self.turn(root, whole_only=True)
            parent = self.short.chance(self.guests, self.taken, root, split[:, at:])
            total += self.long.chance(self.customers, self.tables, parent[self.up], split[:, :at])
        return total / samples


def _frequent(docs: DataFrame, tasks: int) -> tuple[dict[int, int], np.ndarray]:
    """What a sample of the texts tells about dealing out the words.

    These are the words that make up more than one task's share, with the parts to
    split them into, and the :data:`COMMON` most frequent ones, the first first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(_tokens(batch["t"])[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    if tasks == 1:
        return {}, NO_NAMES
    sample = docs.select("t").sample(0.1, seed=1)
    found = stored(sample.mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent")
    total = found.agg(F.sum("n")).first()[0] or 0
    large = found.where(F.col("n") > F.lit(total / tasks)).collect()
    common = found.orderBy(F.desc("n"), "word").limit(COMMON).select("word").toArrow()["word"].to_numpy()
    return {r["word"] % 2**64: int(2 * r["n"] * tasks / total) for r in large}, common.astype(np.int64).view(np.uint64)


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", task_bytes: int = 8_000_000
) -> DataFrame:
    """Learns from the rows that ``learn`` admits and scores all rows.

    ``key`` is an integer column. Returns ``key, n_tokens, n_known,
    train_tokens, base_score, score``; scores are log10 probabilities of the
    whole text, in which all words never seen count as one. ``base_score`` is
    that of an add-one unigram model. A null text counts as empty: it is its end
    alone. Rows that repeat a key are scored one by one. ``task_bytes`` is the
    text whose words one task seats and scores.
    """
    spark, admitted = docs.sparkSession, F.coalesce(learn, F.lit(False)).alias("learn")
    docs = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"), admitted)
    tasks = int((docs.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // task_bytes) + 1
    split, common = _frequent(docs, tasks)
    common = spark.sparkContext.broadcast(common)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def dealt() -> Iterator[pd.DataFrame]:
            codes, lengths, admitted, keys, nulls, rows = (np.concatenate(x) for x in zip(*held, strict=True))
            head = _packed(keys, nulls, lengths)
            yield pd.DataFrame({"task": -1 - rows[:1], "chunk": rows[:1], "data": [head]})
            for task, data in _deal(codes, lengths, admitted, tasks, split, common.value):
                yield pd.DataFrame({"task": [task], "chunk": rows[:1], "data": [data]})

        for whole in batches:
            for at in range(0, len(whole), 1000):
                b = whole.iloc[at : at + 1000]
                held.append((*_tokens(b["t"]), *(b[c].to_numpy() for c in ("learn", "k", "none", "row"))))
                size += len(held[-1][0])
                if size > CHUNK:
                    yield from dealt()
                    held, size = [], 0
        if held:
            yield from dealt()

    def gather(frame: pd.DataFrame) -> Restaurants:
        frame = frame.sort_values("chunk")
        return Restaurants(int(frame["task"].iloc[0]), list(frame["data"]), split, common.value)

    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for kind, (names, n, t) in enumerate(gather(frame).sums() if frame["task"].iloc[0] >= 0 else []):
            part, names = (names % np.uint64(tasks)).astype(np.int64), _short(names, common.value)
            for p in np.unique(part):
                at = part == p
                data = _packed(names[at], n[at].astype(np.int64), t[at].astype(np.int64))
                out.append((frame["task"].iloc[0], 2 * p + kind, data))
        return pd.DataFrame(out, columns=["task", "part", "data"])

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        part = int(frame["part"].iloc[0])
        asked = [_unpacked(d) for d in frame["data"]]
        names, place = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        n, t = (np.bincount(place, np.concatenate([a[i] for a in asked]), len(names)).astype(np.int64) for i in (1, 2))
        sums, ends = [n, t], np.cumsum([0] + [len(a[0]) for a in asked])
        totals = [0, 0, 0, 0]
        if part % 2 == 0:  # the root; words are dealt out evenly, so one part stands for the others
            types = int((n > 0).sum())
            tables, rng = np.minimum(t, 1).astype(float), np.random.default_rng([4, part])
            for _ in range(3):
                chance = np.full(len(t), 1 / (types * tasks + 1))
                tables = seat(t, tables.sum() * tasks - tables, chance, rng)
            sums.append(tables.astype(np.int64))
            totals = [int(n.sum()), types, int(t.sum()), int(tables.sum())]
        told = [_packed(*[s[place[a:b]] for s in sums]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        out = [(task, part, data, 0, 0, 0, 0) for task, data in zip(frame["task"], told, strict=True)]
        out.append((-1, part, None, *totals))
        return pd.DataFrame(out, columns=["task", "part", "data", "seen", "types", "guests", "tables"])

    numbered = docs.select("t", "learn", F.coalesce("k", F.lit(0)).alias("k"), F.isnull("k").alias("none"))
    numbered = numbered.withColumn("row", F.monotonically_increasing_id())
    # Both passes stand in one plan, so that Spark shuffles the words once and reads them twice.
    dealt = numbered.mapInPandas(deal, "task long, chunk long, data binary")
    dealt = dealt.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), "task").groupBy("task")
    asked = dealt.applyInPandas(ask, "task long, part long, data binary")
    kinds = "task long, part long, data binary, seen long, types long, guests long, tables long"
    answers = asked.groupBy("part").applyInPandas(answer, kinds)
    counts = ("seen", "types", "guests", "tables")
    totals = answers.agg(F.struct(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])).scalar()

    def score(frame: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        if frame["task"].iloc[0] < 0:
            return frame[["chunk", "data"]].assign(head=True)
        own = gather(frame)
        n_types, guests, tables = (int(replies[c].iloc[0]) for c in counts[1:])
        told = {p: _unpacked(d) for p, d in zip(replies["part"], replies["data"], strict=True)}
        found = []
        for kind, (names, _, _) in enumerate(own.sums()):
            sums, part = np.zeros((3 - kind, len(names))), (names % np.uint64(tasks)).astype(np.int64)
            for p in np.unique(part):
                sums[:, part == p] = told[2 * int(p) + kind]
            found.append(sums)
        (seen, n, t), split_sums = found
        root = (n - DISCOUNT * t + (STRENGTH + DISCOUNT * tables) / (n_types + 1)) / (STRENGTH + guests)
        chance = np.log10(own.chances(root, split_sums))[own.run]
        seen = seen[own.word][own.up][own.run]
        out, at = [], 0
        for chunk, row in zip(sorted(frame["chunk"]), own.rows, strict=True):
            rows, place = np.unique(row >> 1, return_inverse=True)
            rows = np.diff(rows, prepend=np.uint32(0))
            part = slice(at, at + len(row))
            known = np.bincount(place, seen[part] > 0).astype(np.int32)
            base = np.round(np.bincount(place, np.log10(seen[part] + 1)) / BASE_UNIT).astype(np.int64)
            score = np.round(np.bincount(place, -chance[part]) / SCORE_UNIT).astype(np.int64)
            out.append((chunk, _packed(rows, known, base, score)))
            at += len(row)
        return pd.DataFrame(out, columns=["chunk", "data"]).assign(head=False)

    def total(frame: pd.DataFrame) -> pd.DataFrame:
        keys, nulls, lengths = _unpacked(frame["data"][frame["head"]].iloc[0])
        sums = np.zeros((3, len(keys)), np.int64)
        for data in frame["data"][~frame["head"]]:
            rows, *values = _unpacked(data)
            sums[:, np.cumsum(rows)] += values
        return pd.DataFrame(
            {
                key: pd.Series(keys, dtype="Int64").mask(nulls),
                "n_tokens": lengths,
                "n_known": sums[0],
                "base_score": sums[1] * BASE_UNIT,
                "score": -sums[2] * SCORE_UNIT,
            }
        )

    replies = answers.where("task >= 0").select("task", "part", "data", *[totals[c].alias(c) for c in counts])
    scored = dealt.cogroup(replies.groupBy("task")).applyInPandas(score, "chunk long, data binary, head boolean")
    schema = f"`{key}` long, n_tokens long, n_known long, base_score double, score double"
    found = scored.groupBy("chunk").applyInPandas(total, schema)
    rate = F.log10(totals["seen"] + totals["types"] + 1)
    base = F.col("base_score") - F.col("n_tokens") * rate
    known = [f"`{key}`", "n_tokens", "n_known", totals["seen"].alias("train_tokens")]
    return stored(found.select(*known, base.alias("base_score"), "score"), "text-scores")
