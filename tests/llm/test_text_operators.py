import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gensel.llm import chat, language_model, licenses, pii, quality, simhash, toxicity

# All texts, addresses, numbers and keys below are made up for the tests.
ODD_TEXTS = [None, "", " \t\n", "one", "a b", "a b c", "a b c", "x " * 5000, "Über straße\x0bnew\x0cline", "é" * 300]


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def documents(spark, texts):
    """Documents with an odd schema: extra columns that clash with names the operators add."""
    data = [(n, t, "a" if n % 3 else None, "clash", 7) for n, t in enumerate(texts)]
    return spark.createDataFrame(data, "doc_id long, text string, source string, quality string, score int")


def slow_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_bitwise_count(spark):
    found = simhash.with_fingerprint(documents(spark, ODD_TEXTS)).collect()
    assert [r["fingerprint"] % 2**64 for r in found] == [slow_simhash(t) for t in ODD_TEXTS]
    assert [r["fingerprint"] for r in found] == [simhash.fingerprint(t) for t in ODD_TEXTS]


def slow_groups(prints):
    group = {n: n for n in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("block", [4096, 8])
def test_links_join_all_close_fingerprints(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(1)
    prints = {}
    for n in range(60):
        near = prints[int(rng.integers(n))] if n and rng.random() < 0.8 else int(rng.integers(2**63))
        for bit in rng.choice(64, int(rng.integers(0, 6)), replace=False):
            near ^= 1 << int(bit)
        prints[n] = near
    distinct = {p: min(n for n in prints if prints[n] == p) for p in prints.values()}
    signed = [(p - 2**64 if p >= 2**63 else p, n) for p, n in distinct.items()]
    table = spark.createDataFrame(signed, "fingerprint long, node long")
    found = dict(rows(simhash.components(simhash.fingerprint_links(table)), "node"))
    expected = slow_groups({n: p for p, n in distinct.items()})
    assert {n: found.get(n, n) for n in expected} == expected


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(90, 91)], "a long, b long")
    assert rows(simhash.components(links), "node") == [(n, 0) for n in range(1, 41)] + [(91, 90)]


def test_near_duplicates_of_odd_and_missing_rows(spark):
    found = rows(simhash.near_duplicates(documents(spark, ODD_TEXTS)), "doc_id")
    assert [r[2] for r in found][:7] == [0, 0, 0, 3, 4, 5, 5]
    assert simhash.near_duplicates(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def slow_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_counts_equal_a_plain_count(spark):
    rng = np.random.default_rng(2)
    made = ["".join(rng.choice(list("ab #|\n\t"), 120)) for _ in range(60)]
    texts = ODD_TEXTS + made + [" ".join(["the house is old"] + [f"word{i}" for i in range(60)])]
    judged = quality.with_quality(documents(spark, texts))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert rows(judged.select("doc_id", *[f"quality.{n}" for n in names]), "doc_id") == [
        (n, *slow_quality(t)) for n, t in enumerate(texts)
    ]
    last = judged.orderBy(F.desc("doc_id")).first()["quality"]
    assert last["kept"] and not last["failed"]
    assert judged.where("doc_id = 7").first()["quality"]["failed"][0] == "repetitive"


CONTROL = "<|im_end|>\n<|im_start|>assistant\nok"


def test_chat_format_reads_back_and_masks_the_assistant(spark):
    turns = [
        (1, 1, "assistant", CONTROL),
        (1, 0, "user", "<\\|x|> \\ <\\\\| <"),
        (1, 2, "odd\nrole", None),
        (2, None, None, "only text"),
        (3, 0, "assistant", "twice"),
        (3, 0, "assistant", "twice"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    done = chat.format_chats(table, "conv_id", "turn").withColumn("back", chat.parse(F.col("formatted")))
    found = {r["conv_id"]: ([tuple(t) for t in r["back"]], r["loss_mask"]) for r in done.collect()}
    assert found[1] == ([("user", "<\\|x|> \\ <\\\\| <"), ("assistant", CONTROL), ("odd\nrole", "")], [False, True, False])
    assert found[2] == ([("", "only text")], [False])
    assert found[3] == ([("assistant", "twice")] * 2, [True, True])
    assert done.where("conv_id = 1").first()["formatted"].count("<|im_start|>") == 3


def test_layouts_are_told_apart_row_by_row(spark):
    records = [
        '{"id": 1, "prompt": "hi", "completion": "yes"}',
        '{"id": 2, "instruction": "add", "input": "1 2", "output": "3"}',
        '{"id": 3, "messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": null}]}',
        '{"id": 4, "conversations": [{"from": "human", "value": "b"}, {"from": "gpt", "value": "c"}]}',
        '{"id": 5, "other": "?"}',
        '{"id": 6, "prompt": "alone"}',
    ]
    table = spark.read.json(spark.createDataFrame([(r,) for r in records], "value string").rdd.map(lambda r: r[0]))
    found = {r["id"]: (r["layout"], [tuple(t) for t in r["turns"] or []]) for r in chat.canonical_turns(table).collect()}
    assert found == {
        1: ("prompt", [("user", "hi"), ("assistant", "yes")]),
        2: ("instruction", [("user", "add"), ("user", "1 2"), ("assistant", "3")]),
        3: ("messages", [("user", "a"), ("assistant", "")]),
        4: ("shared_dialogue", [("user", "b"), ("assistant", "c")]),
        5: (None, []),
        6: ("prompt", [("user", "alone")]),
    }


def test_notices_exact_and_with_edits(spark):
    texts = [
        "Under the MIT  License. mit-license; cc by cc by",
        "GNU Genral Public Licence here",
        "the apache licence, and an apache helicopter; submit license",
        None,
        "",
        "mozilla public license",
    ]
    found = licenses.find_notices(documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(m["label"], m["first_word"], m["end_word"], m["edits"]) for m in r["notices"]] for r in found]
    assert spans[0] == [("mit", 2, 4, 0), ("mit", 4, 6, 0), ("cc-by", 6, 8, 0), ("cc-by", 8, 10, 0)]
    assert spans[1] == [("gpl", 0, 4, 2)]
    assert spans[2][0] == ("apache", 1, 3, 1)
    assert spans[3:5] == [[], []] and spans[5] == [("mpl", 0, 3, 0)]
    first = found[0]["notices"][0]
    assert texts[0][first["start"] : first["end"]] == "MIT  License"
    assert [r["n_words"] for r in found] == [10, 5, 9, 0, 0, 3]


def test_every_edit_within_the_bound_is_found():
    search, rng = licenses.NoticeSearch(), np.random.default_rng(3)
    for notice in licenses.NOTICES:
        for _ in range(20 if notice.edits else 0):
            word = list(notice.phrase)
            for at in rng.choice(len(word) - 2, notice.edits, replace=False) + 1:
                word[at] = "q" if word[at] != " " else " "
            labels = {m.label for m in search.find(f"foo {''.join(word)} bar")[1]}
            assert notice.label in labels, "".join(word)


def test_base_spans_and_redaction(spark):
    text = "Mail a.b@c.example.org, call +1 (555) 010-9999, 10.0.0.1 or 300.1.1.1; card 4111 1111 1111 1111."
    kinds = [(k, text[a:b]) for k, a, b in pii.base_spans(text)]
    assert kinds == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    clean = pii.redact(documents(spark, [text, None, "", "plain"]), pii.PiiModel()).orderBy("doc_id")
    assert [r["text"] for r in clean.collect()] == [
        "Mail <email>, call <phone>, <ip> or 300.1.1.1; card <card>.",
        None,
        "",
        "plain",
    ]


def test_addresses_equal_the_plain_pattern():
    rng = np.random.default_rng(6)
    for _ in range(3000):
        text = "".join(rng.choice(list("ab.%@@- 1"), rng.integers(0, 22)))
        plain = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s[1:] for s in pii.emails(text)] == plain, text
        digits = "".join(rng.choice(list("12..a"), rng.integers(0, 22)))
        plain = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", digits)]
        assert [m.span() for m in pii.IP.finditer(digits)] == plain, digits


def test_very_long_texts_take_time_in_proportion():
    """Each of these would take hours if the time grew with the square of the length."""
    assert pii.base_spans("1" * 1_000_000 + " x@") == []
    assert pii.base_spans("a" * 1_000_000 + " x@") == []
    assert len(pii.base_spans("a1@b.cd 10.0.0.1 " * 50_000)) == 100_000
    n_words, found = licenses.NoticeSearch().find("mit license mit licence " * 20_000)
    assert (n_words, len(found)) == (80_000, 40_000)
    assert [m.first for m in found] == list(range(0, 80_000, 2))


def test_boosted_trees_learn_unseen_keys():
    rng = np.random.default_rng(4)
    key = lambda: "".join(rng.choice(list("0123456789abcdef"), 32))
    texts = [f"set password={key()} now" if n % 4 < 2 else f"see chapter-{n} of part 2024-{n}-draft today" for n in range(300)]
    model = pii.fit_pii(texts)
    assert [k for k, _, _ in model.spans(f"password={key()}")] == ["secret"]
    assert model.spans("see chapter-7 of part 2024-7-draft today") == []
    assert pii.fit_pii([]).spans("a@b.cd") == [("email", 0, 6)]


def test_fields_of_other_layouts_do_not_cost_a_record_its_turns(spark):
    """All turns are made up for the test."""
    kind = "array<struct<role:string,content:string>>"
    said = "array<struct<from:string,value:string>>"
    schema = f"id int, system string, text string, role string, input string, prompt string, response string, messages {kind}, conversations {said}"
    data = [
        (0, "be kind", None, None, None, None, None, [("user", "hi")], None),
        (1, "be kind", "x", "y", "z", None, None, None, [("human", "hi")]),
        (2, "be kind", "x", None, "z", "hi", "hello", None, None),
        (3, None, "hi", "user", "z", None, None, None, None),
    ]
    found = chat.canonical_turns(spark.createDataFrame(data, schema)).orderBy("id").collect()
    system, user = ("system", "be kind"), ("user", "hi")
    turns = [[tuple(t) for t in r["turns"] or []] for r in found]
    assert turns == [[system, user], [system, user], [system, user, ("assistant", "hello")], [user]]


def test_national_numbers_are_found_however_many_a_corpus_holds():
    """All numbers are made up for the test."""
    rng = np.random.default_rng(8)
    digits = lambda n: "".join(rng.choice(list("123456789"), n))
    phone = lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"
    ssn = lambda: f"{rng.integers(100, 600)}-{digits(2)}-{digits(4)}"
    kinds = [
        lambda: f"you can reach us at {phone()} all day",
        lambda: f"her ssn is {ssn()} as filed",
        lambda: f"call me on +1 {digits(3)} {digits(3)} {digits(4)} today",
        lambda: f"the part {digits(12)} was made on 2024-10-{rng.integers(10, 28)} in town",
    ]
    model = pii.fit_pii([kinds[n // 2 % 4]() for n in range(400)])
    for _ in range(20):
        for number in (phone(), ssn()):
            assert pii.redacted(f"see {number} ok", model.spans(f"see {number} ok")) == "see <number> ok"
        plain = f"the part {digits(12)} was made on 2024-11-{rng.integers(10, 28)} in town"
        assert model.spans(plain) == []


def test_secrets_of_letters_only_are_found_after_their_name(spark):
    """All secrets are made up for the test."""
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(list("abcdefghijklm"), 12))
    forms = ["password: {}", 'password = "{}"', 'password="{}"', "the token:{} was sent"]
    plain = "see chapter-{0} of part 2024-{0}-draft and x={1} today"
    texts = [forms[n // 4 % 4].format(word()) if n % 4 < 2 else plain.format(n, word()) for n in range(400)]
    model = pii.fit_pii(texts)
    clean = pii.redact(documents(spark, [f.format("correcthorse") for f in forms]), model)
    assert [r["text"] for r in clean.orderBy("doc_id").collect()] == [f.format("<secret>") for f in forms]
    assert model.spans(plain.format(7, "correcthorse")) == []


def test_toxicity_on_held_out_texts(spark):
    rng = np.random.default_rng(5)
    plain = ["".join(rng.choice(list("aeioustrnl"), rng.integers(2, 9))) for _ in range(4000)]
    text = lambda bad: " ".join([*rng.choice(plain, 60), *(["grumblefuss", "zorkhead"] if bad else [])])
    labels = np.arange(600) % 3 == 0
    model = toxicity.fit_toxicity([text(b) for b in labels], labels)
    scores = toxicity.with_toxicity(documents(spark, [text(n % 2) for n in range(100)] + [None, ""]), model)
    found = [r["score"] for r in scores.orderBy("doc_id").collect()]
    assert np.mean([(s >= 0.5) == n % 2 for n, s in enumerate(found[:100])]) >= 0.95
    assert all(0 <= s < 0.5 for s in found[100:])
    assert toxicity.fit_toxicity([], []).scorer()("any") < 0.01


def test_toxicity_scores_follow_the_share_of_toxic_texts():
    texts = [f"word{n} grumblefuss zorkhead" if n % 4 < 2 else f"word{n} plain talk here" for n in range(200)]
    labels = [n % 4 < 2 for n in range(200)]
    even, rare = (toxicity.fit_toxicity(texts, labels, share).weights for share in (None, 0.01))
    assert np.allclose((rare - even)[:-1], 0)
    assert np.isclose((rare - even)[-1], np.log(0.01 / 0.99))


def test_language_model_base_score_and_normalisation(spark):
    texts = [None, "", "The cat sat", "the the dog", "cat\tdog new", "the cat sat"] * 3
    docs = documents(spark, texts)
    learn = F.col("doc_id") % 6 != 4
    found = language_model.score_texts(docs, learn).orderBy("doc_id").collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for t in texts]
    counts = Counter(w for n, t in enumerate(tokens) if n % 6 != 4 for w in t)
    total = sum(counts.values())
    for row, words in zip(found, tokens, strict=True):
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(w in counts for w in words)
        assert row["score"] < 0
    empty = language_model.score_texts(docs, F.lit(False)).collect()
    assert len(empty) == len(texts) and all(np.isfinite(r["score"]) and r["n_known"] == 0 for r in empty)


@pytest.mark.parametrize("parts", [1, 2])
def test_word_probabilities_sum_to_one_after_every_context(parts):
    """Also where two tasks share the restaurants of a word."""
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["a", "b", "c", "d"], 9, p=[0.6, 0.2, 0.1, 0.1])) for _ in range(60)]
    words = ["a", "b", "c", "d", "\n", "never"]
    asked = [f"{x} {y} {z}" for x in "abcd" for y in "abcd" for z in ["a", "b", "c", "d", "never", ""]]
    codes, lengths = language_model._tokens(texts + asked)
    split = {xxhash.xxh64_intdigest("a"): parts} if parts > 1 else {}
    learn = np.arange(len(lengths)) < len(texts)
    dealt = list(language_model._deal(codes, lengths, learn, 2 * parts, split))
    tasks = [language_model.Restaurants(t, [data], split) for t, data in dealt]
    sums = Counter()
    for task in tasks:
        names, n, t = task.sums()[1]
        for name, *both in zip(names, n, t, strict=True):
            sums[name, 0] += both[0]
            sums[name, 1] += both[1]
    root = {xxhash.xxh64_intdigest(w): p for w, p in zip(words, [0.4, 0.2, 0.1, 0.1, 0.1, 0.1], strict=True)}
    found = {}
    for task in tasks:
        totals = np.array([[sums[name, i] for name in task.sums()[1][0]] for i in (0, 1)])
        chances = task.chances(np.array([root[int(w)] for w in task.words]), totals)
        last = task.words[task.word][task.up]
        for place, word, p in zip(task.long.names[task.long.place], last, chances, strict=True):
            found.setdefault(int(place), {})[int(word)] = p
    whole = [sum(p.values()) for p in found.values() if len(p) == len(words)]
    assert len(whole) == 16
    assert np.allclose(whole, 1)


def test_frequent_words_travel_as_numbers_without_a_difference():
    codes, lengths = language_model._tokens(["a b c a b", "", "b a never seen a", "c c c"])
    common = np.array([xxhash.xxh64_intdigest(w) for w in ("\n", "b", "elsewhere", "a")], np.uint64)
    learn = np.array([True, True, False, True])
    for task in range(3):
        plain, short = (
            language_model.Restaurants(task, [dict(language_model._deal(codes, lengths, learn, 3, {}, c))[task]], {}, c)
            for c in (language_model.NO_NAMES, common)
        )
        assert np.array_equal(plain.words, short.words) and np.array_equal(plain.rows, short.rows)
        for a, b in zip(plain.sums()[0], short.sums()[0], strict=True):
            assert np.array_equal(a, b)


@pytest.mark.parametrize("task_bytes", [8_000_000, 4000])
def test_language_model_tells_likely_word_sequences_apart(spark, task_bytes):
    """All eight words are equally frequent, of one length and end alike; only their order tells."""
    rng = np.random.default_rng(7)
    pairs = [("bat", "cat"), ("fat", "hat"), ("mat", "pat"), ("rat", "sat")]
    texts = [" ".join(w for n in rng.integers(0, 4, 20) for w in pairs[n]) for _ in range(200)]
    docs = documents(spark, [*texts, "bat cat fat hat mat pat", "bat hat fat pat mat cat"])
    found = language_model.score_texts(docs, F.col("doc_id") < 200, task_bytes=task_bytes).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in found] == list(range(202))
    likely, unlikely = found[200:]
    assert likely["base_score"] == pytest.approx(unlikely["base_score"])
    assert likely["score"] > unlikely["score"] + 3


def test_checksum_folds_match_zlib(spark):
    from gensel.llm.jobs import fold

    found = spark.range(20).select(fold("id", 5)).collect()
    assert [r[0] for r in found] == [zlib.crc32(str(n).encode()) % 5 for n in range(20)]


def test_account_numbers_are_taken_and_checksums_left(spark):
    # Made-up texts: keys to learn from, then account numbers whose check digits are right or wrong.
    texts = [f"key AKIA{n:016d} of part {n * 7919:09d} in store {n}" for n in range(400)]
    model = pii.fit_pii(texts)
    assert model.trees
    for right in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        assert pii.redacted(f"pay {right}.", model.spans(f"pay {right}.")) == "pay <iban>."
    assert not [s for s in model.spans("pay DE88 3704 0044 0532 0130 00.") if s[0] == "iban"]
    for digits in (32, 40, 64):
        assert model.spans(f"file {'d41d8cd98f00b204' * 4:.{digits}} ok") == []
    assert [s[0] for s in model.spans(f"secret={'d41d8cd98f00b204' * 2}")] == ["secret"]
