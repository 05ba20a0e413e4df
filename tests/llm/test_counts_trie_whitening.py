import hashlib
import os
import random

import numpy as np
import pytest

from gensel.llm import prefix_trie, token_counts, whitening

# All texts, turns and vectors below are made up for the tests.


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    return token_counts.TokenCounter(definition, token_counts.whole_tokens(definition))


def n_ids(counter, text):
    return len(counter.tokenizer.encode(text, add_special_tokens=False).ids)


def test_vocabulary_words_are_single_tokens(counter):
    words = random.Random(1).sample(list(counter.sizes)[: counter.whole], 500)
    assert all(n_ids(counter, w) == 1 for w in words)
    assert "the" in counter.sizes and "a1" not in counter.sizes


def test_counts_equal_the_tokenizer_on_odd_characters(counter):
    parts = ["Σ", "ς", "İ", "é", "̸", " ", "\x1c", "\x85", "​", "'s", "'LL", "’", "<|endoftext|>",
             "<|startoftext|>", "<|", "|>", "１", "Ⅷ", "ǅ", "漢字", "😀", "\n", " ", "12", "abc", "don't", "ﬁ", "_", "\x00"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    assert [counter.count(t) for t in texts] == [n_ids(counter, t) for t in texts]


def test_long_texts_are_counted_whole(counter, monkeypatch):
    text = "Words, and again wörds; " * 400 + "x" * 3000
    want = n_ids(counter, text)
    monkeypatch.setattr(token_counts, "PART", 100)
    monkeypatch.setattr(token_counts, "REMEMBERED", 1)
    assert counter.count(text) == want == counter.count(text)
    assert counter.count(" " * 1_000_000 + "one") == 1


def test_token_counts_keep_all_rows(spark, counter, tokenizer_file):
    texts = [None, "", " \n", "one two", "one two", "It's <|endoftext|>", "é" * 300]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = token_counts.with_token_counts(docs, tokenizer_file).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in found] == [n_ids(counter, t or "") for t in texts]
    assert token_counts.with_token_counts(docs.limit(0), tokenizer_file).count() == 0


def slow_trie(conversations):
    """Every node by comparing all conversations; ``conversations`` maps an id to its (role, text) turns."""
    members = {}
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members.setdefault(tuple(conversations[c][:d]), []).append(c)
    children = {p: [q for q in members if q and q[:-1] == p] for p in members}
    leaves, saved, found = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        saved[p] = own + sum(saved[q] for q in children[p])
        ends = ",".join(str(c) for c in members[p] if len(conversations[c]) == len(p))
        parent = members[p[:-1]][0] if p else None
        found.append((members[p][0], len(p), parent, len(members[p]), len(children[p]), leaves[p], saved[p],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return found


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple((x is not None, x) for x in r))


@pytest.mark.parametrize(("shard_turns", "band"), [(1_000_000, 32), (40, 2)])
def test_trie_equals_a_comparison_of_all_conversations(spark, monkeypatch, shard_turns, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    rng = random.Random(3)
    said = [("user", "hi"), ("user", "Grüße"), ("assistant", "hi"), ("", "")]
    conversations = {c: [rng.choice(said[: 1 + c % 4]) for _ in range(rng.choice([0, 1, 2, 3, 9]))] for c in range(90)}
    conversations |= {c: [said[1]] * 40 for c in range(100, 130)}
    turns = [(c, n, *t, "clash") for c, own in conversations.items() for n, t in enumerate(own)]
    turns = [(c, n or None, r or None, t or None, x) for c, n, r, t, x in turns] + [(None, 1, "user", "lost", "clash")]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, 5]], "conv_id long")
    found = prefix_trie.prefix_trie(table, others=ids, shard_turns=shard_turns)
    assert in_order(found.collect()) == in_order(slow_trie(conversations))


def test_no_conversation_gives_no_node(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(table).count() == 0


def test_turns_of_equal_number_have_one_order(spark):
    turns = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [(r["depth"], r["n_convs"]) for r in found.orderBy("depth").collect()] == [(0, 2), (1, 2), (2, 2)]


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, n string")


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(300, 8)) * [9, 7, 5, 3, 2, 1, 1, 0] + 2  # the last entry never varies
    values = np.concatenate([values, np.repeat(values[:1], 200, axis=0)])
    odd = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [float("inf")] * 8), (904, []), (905, [1.0])]
    table = vectors(spark, [(n, v.tolist()) for n, v in enumerate(values)] + odd)
    found = whitening.whiten(table).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(values * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    spread, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ directions[:, :-5:-1] / np.sqrt(spread[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    np.testing.assert_allclose(found["explained"][:4], spread[:-5:-1] / spread.sum(), rtol=1e-9)
    assert [int(v) for v in found["deviation"][::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_whitening_of_few_or_huge_vectors(spark):
    assert whitening.whiten(vectors(spark, [(1, [1.0])]).limit(0)).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0  # nothing varies
    found = whitening.whiten(vectors(spark, [(None, [1e12, 2.0]), (1, [3e12, 2.0]), (1, [3e12, 2.0])])).collect()
    assert sorted((r["vec_id"] or 0, r["component"]) for r in found) == [(0, 1), (1, 1), (1, 1)]
    assert {int(r["deviation"]) for r in found} == {(2 * 10**12 * 256) ** 2}
