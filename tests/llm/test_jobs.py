"""The jobs' columns against plain Python, over made-up tables with nulls, repeated rows and a very long text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
import xxhash

from gensel.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOTICE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Everything below, personal data included, is made up for the tests.
TEXTS = [
    None, "", "  \t", "One two three", "one TWO three", "one two three four", "a b a b a b a b",
    "Under the MIT License, or CC BY 4.0; the mit license.", "GNU General  Public\nLicense. Apache License",
    "Mail jo@mail.example or +44 20 7946 0958; host 10.0.0.1 and 999.1.1.1", "Card 4111 1111 1111 1111, not 4111111111111112",
    "line one\nline two\nline one\n\n#$%", "é ü " * 40, "word " * 60, "the cat sat on the mat and ran home " * 4000,
    *[f"plain text number {n} about gardens and the weather in spring " * 3 for n in range(25)],
    *[f"you idiot number {n}, what a stupid moron you are " * 2 for n in range(25)],
]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(n, t, "en", [None, "web", "books", "web"][n % 4], len(t or ""), "clash") for n, t in enumerate(TEXTS)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string")
    table.write.parquet(f"{folder}/documents.parquet")
    labels = [(n, 1, int("idiot" in (t or ""))) for n, t in enumerate(TEXTS) if n != 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    table.limit(0).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").limit(0).write.parquet(f"{empty}/labels.parquet")
    vectors = [(n, [math.sin(n * k) for k in range(1, 9)] if n % 9 else None) for n in range(120)]
    for path, rows in ((folder, vectors), (empty, [])):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    return folder, empty


def by_id(df):
    found = df.collect()
    assert len(found) == len(TEXTS)
    return [r for r in sorted(found, key=lambda r: r["doc_id"])]


def fold(n, folds):
    return zlib.crc32(str(n).encode()) % folds


def test_toxicity_columns(spark, base):
    for r in by_id(jobs.score_toxicity(spark, base[0])):
        assert r["held_out"] == (fold(r["doc_id"], 5) == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_licence_columns(spark, base):
    for r, text in zip(by_id(jobs.scan_licenses(spark, base[0])), TEXTS, strict=True):
        words = NOTICE_WORD.findall(lower(text))
        places = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        labels = {label for _, label in places}
        want = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))
        assert tuple(r[1:6]) == want
        assert labels <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_quality_columns(spark, base):
    for r, text in zip(by_id(jobs.check_quality(spark, base[0])), TEXTS, strict=True):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed
        assert tuple(r[1:7]) == want
        assert not (failed and r["kept"])


def test_near_duplicate_columns(spark, base):
    found = by_id(jobs.near_duplicate_documents(spark, base[0]))
    prints = []
    for text in TEXTS:
        words = WORD.findall(lower(text))
        runs = Counter(" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else {}
        hashes = [(xxhash.xxh64_intdigest(s.encode(), 42), n) for s, n in runs.items()]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes if h >> b & 1) > sum(runs.values())))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    assert [(r["fingerprint"], r["component_id"]) for r in found] == [(f"{p:016x}", g) for p, g in zip(prints, group, strict=True)]


def test_language_model_columns(spark, base):
    texts = [[*WORD.findall(lower(t)), "\n"] for t in TEXTS]
    counts = Counter(w for n, words in enumerate(texts) if fold(n, 7) != 2 for w in words)
    total = sum(counts.values())
    for r, words in zip(by_id(jobs.score_language(spark, base[0])), texts, strict=True):
        want = fold(r["doc_id"], 7) == 2, len(words), sum(w in counts for w in words), total
        assert tuple(r[1:5]) == want
        score = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r["base_score"] == pytest.approx(score) and r["score"] < 0


def test_mixing_columns(spark, base):
    sizes = [len(WORD.findall(t or "")) for t in TEXTS]
    sources = [[None, "web", "books", "web"][n % 4] for n in range(len(TEXTS))]
    found = by_id(jobs.mix_sources(spark, base[0]))
    for r, size, source in zip(found, sizes, sources, strict=True):
        assert (r["size"], r["source_size"]) == (size, sum(s for s, o in zip(sizes, sources, strict=True) if o == source))
        assert r["taken"] <= 3 * size and (not size or r["taken"] % size == 0)
    assert sum({s: r["target"] for r, s in zip(found, sources, strict=True)}.values()) == pytest.approx(sum(sizes))


def test_personal_data_columns(spark, base):
    found = by_id(jobs.find_personal_data(spark, base[0]))
    assert [tuple(r[1:5]) for r in found if any(r[1:5])] == [(1, 1, 0, 1), (0, 0, 1, 0)]
    for r in found:
        base_spans = [s for s in r["spans"].split(",") if s.split(":")[0] in ("email", "ip", "card", "phone")]
        assert r["base_sha256"] == hashlib.sha256(",".join(base_spans).encode()).hexdigest()


def test_packing_columns(spark, base):
    found = jobs.pack_sequences(spark, base[0]).collect()
    assert {r["doc_id"] for r in found} == set(range(len(TEXTS)))
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in found)
    for (s, offset, length), (t, after, _) in zip(places, places[1:], strict=False):
        assert offset + length <= 1024 and after == (offset + length if s == t else 0)


def test_search_columns(spark, base):
    vectors = {r["vec_id"]: r["embedding"] for r in jobs.table(spark, base[0], "embeddings").collect() if r["embedding"]}
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in jobs.search_vectors(spark, base[0]).collect()}
    for query in (50, 100):
        near = sorted((-cosine(vectors[query], v), n) for n, v in vectors.items() if n != query)[:5]
        for rank, (score, n) in enumerate(near, 1):
            assert found[query, rank] == (n, pytest.approx(-score))
    assert len(found) == 10


def test_formatted_conversations(spark):
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", None), (1, 2, "assistant", "é!"), (2, 0, "user", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in jobs.format_conversations(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, row in found.items():
        own = [(role, text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        assert tuple(row[1:5]) == (len(own), digest(said), len(learned), digest(learned))
    assert jobs.format_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["score_toxicity", "scan_licenses", "pack_sequences", "near_duplicate_documents", "check_quality",
                                  "score_language", "mix_sources", "find_personal_data", "search_vectors", "count_tokens",
                                  "whiten_vectors"])
def test_an_empty_table_gives_no_rows(spark, base, name):
    assert getattr(jobs, name)(spark, base[1]).count() == 0
