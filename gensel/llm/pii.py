"""Finds and redacts personal data and secrets.

Validated patterns give the base spans. Beyond them, broad generators propose
further, overlapping candidates, and boosted trees judge each by its format and
context. The trees learn from the corpus itself: validated spans, well-known key
formats, national phone and identity numbers and values that a word before them
names are the positive examples. Numbers that may or may not be a phone number
are left out, and all other candidates are the negative ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone", "number", "secret")

#: An address is a run of these characters, an at sign and a host.
MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Further candidates: long numbers, and tokens that mix letters and digits or follow an equals sign.
NUMBERS = re.compile(r"[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
TOKENS = re.compile(r"(?<![^\s=:\"'])[A-Za-z0-9_/+.-]*[0-9][A-Za-z0-9_/+.-]{5,}|(?<==)[^\s\"',;]{6,}")

#: Formats of access keys that are public knowledge, and assignments to a password or the like.
KNOWN_SECRET = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[0-9A-Za-z-]{10,}")
SECRET_NAMES = "password|passwd|pwd|secret|token|api_?key"
ASSIGNED = rf"(?i)(?:{SECRET_NAMES})[\"']?\s*[=:]\s*"
NAMED_SECRET = re.compile(ASSIGNED + r"[\"']?$")
NAMED_VALUE = re.compile(ASSIGNED + r"[\"']?([^\s\"',;]+)")

#: Every pattern needs a digit, an at sign, an equals sign or the name of a secret.
WORTH_READING = f"[0-9@=]|(?i:{SECRET_NAMES})"

#: Bank account numbers with country and check digits, in one piece or in groups of four.
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")

#: Plain checksums in hexadecimal digits, which are secrets only where a name says so.
CHECKSUM = re.compile(r"[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}")

#: National phone numbers (555 010-9999, 020 7946 0958), social security numbers, and words that announce either.
NATIONAL = re.compile(
    r"\(?[0-9]{3}(?:\)\x20?|[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"
    r"|\(?0[0-9]{1,4}(?:\)\x20?|[\x20.-])[0-9]{2,8}(?:[\x20.-][0-9]{2,4}){0,3}"
    r"|(?!000|666|9)[0-9]{3}[\x20-](?!00)[0-9]{2}[\x20-](?!0000)[0-9]{4}"
)
COUNTRY = re.compile(r"^\+[0-9]{1,3}[\x20.-]?")
NAMED_NUMBER = re.compile(r"(?i)\b(call|(tele)?phone|tel|fax|mobile|cell|ssn|social security)\b[^0-9]{0,12}$")

#: Groups of digits as in phone numbers of many countries, but also in other numbers.
GROUPED = re.compile(r"[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){2,4}")
CONTEXT = re.compile(r"(?i)pass|pwd|secret|token|key|phone|tel|call|fax|mail|card|visa|ssn|account|iban")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_iban(value: str) -> bool:
    """Whether the check digits are right: moved to the end and with letters as numbers, the rest by 97 is 1."""
    if not IBAN.fullmatch(value):
        return False
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def emails(text: str) -> list[tuple[str, int, int]]:
    """Leftmost addresses, found from their at signs so that long runs of letters are read once."""
    spans, low, at = [], 0, text.find("@")
    while at >= 0:
        start, host = low + len(text[low:at].rstrip(MAILBOX)), HOST.match(text, at + 1)
        found = host and start < at
        if found:
            spans.append(("email", start, host.end()))
        low, at = host.end() if found else at + 1, text.find("@", at + 1)
    return spans


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Validated spans: leftmost matches of each kind that do not overlap within the kind, by kind and start."""
    spans = emails(text)
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub(r"[^0-9]", "", m.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append(("phone", *m.span()))
    return spans


def _covered(text: str, spans: list[tuple[str, int, int]]) -> bytearray:
    """One byte per character, 1 where a span covers it."""
    mask = bytearray(len(text))
    for _, start, end in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def candidates(text: str) -> list[tuple[str, int, int]]:
    """What might be personal data; spans may overlap."""
    spans = [("number", *m.span()) for m in NUMBERS.finditer(text)]
    tokens = [m for m in TOKENS.finditer(text) if not _is_national(m.group()) and not CHECKSUM.fullmatch(m.group())]
    spans += [("secret", *m.span()) for m in tokens]
    spans += [("iban", *m.span()) for m in IBAN.finditer(text) if _is_iban(m.group())]
    return list(dict.fromkeys(spans + [("secret", *m.span(1)) for m in NAMED_VALUE.finditer(text)]))


def features(text: str, span: tuple[str, int, int]) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    digits, upper = sum(c.isdigit() for c in value), sum(c.isupper() for c in value)
    letters = sum(c.isalpha() for c in value)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False))
    return [
        kind == "secret",
        len(value),
        digits,
        digits / len(value),
        upper / len(value),
        letters / len(value),
        changes / len(value),
        len(set(value)) / len(value),
        value.count("."),
        value.count("-") + value.count(" "),
        value[0] in "+(",
        before[-1:] in ("=", ":"),
        bool(CONTEXT.search(before)),
        after.isalnum(),
        _is_national(value),
        bool(NAMED_NUMBER.search(before)),
        bool(NAMED_SECRET.search(before)),
        bool(KNOWN_SECRET.search(value)) or _is_iban(value),
    ]


def _is_national(value: str) -> bool:
    return bool(NATIONAL.fullmatch(value)) and 9 <= sum(c.isdigit() for c in value) <= 12


def _label(text: str, span: tuple[str, int, int], known: bytearray) -> bool | None:
    """Whether a candidate is personal; None if neither its format nor the words before it tell."""
    kind, start, end = span
    value, before = text[start:end], text[max(0, start - 24) : start]
    if known.find(1, start, end) >= 0 or KNOWN_SECRET.search(value) or NAMED_SECRET.search(before) or _is_iban(value):
        return True
    digits = sum(c.isdigit() for c in value)
    number = value.strip("(+")
    if not re.fullmatch(r"[0-9\x20().-]+", number):
        return False
    if _is_national(value) or (digits <= 15 and NAMED_NUMBER.search(before)):
        return True
    return None if 9 <= digits <= 11 and GROUPED.fullmatch(number) else False


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3):
    """Gradient boosting for a 0/1 label; returns (start, trees), each tree a nested tuple."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 17)[1:-1])) for column in x.T]
    start = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    score, trees = np.full(len(y), start), []

    def grow(rows: np.ndarray, slope: np.ndarray, curve: np.ndarray, levels: int):
        g, h = slope[rows].sum(), curve[rows].sum()
        best = (1e-6, None)
        for f, edges in enumerate(cuts) if levels else ():
            for cut in edges:
                left = x[rows, f] <= cut
                gl, hl = slope[rows][left].sum(), curve[rows][left].sum()
                gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
                if gain > best[0]:
                    best = (gain, (f, float(cut), left))
        if best[1] is None:
            return rate * g / (h + 1)
        f, cut, left = best[1]
        return f, cut, grow(rows[left], slope, curve, levels - 1), grow(rows[~left], slope, curve, levels - 1)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        tree = grow(np.arange(len(y)), y - p, p * (1 - p), depth)
        trees.append(tree)
        score += np.array([_leaf(tree, row) for row in x])
    return start, trees


def _leaf(tree, row) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees and the score from which a candidate is redacted; without trees only base spans count."""

    start: float = 0.0
    trees: tuple = ()
    threshold: float = float("inf")

    def score(self, row: list[float]) -> float:
        return self.start + sum(_leaf(t, row) for t in self.trees)

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Base spans, then added ones by kind and start. Added spans overlap no other span."""
        if not text:
            return []
        spans = base_spans(text)
        added = []
        if self.trees:
            taken = _covered(text, spans)
            judged = sorted((-self.score(features(text, s)), s) for s in candidates(text))
            for score, span in judged:
                _, start, end = span
                if -score >= self.threshold and taken.find(1, start, end) < 0:
                    taken[start:end] = b"\1" * (end - start)
                    added.append(span)
        return spans + sorted(added)


def fit_pii(texts: list[str], precision: float = 0.98) -> PiiModel:
    """Learns from texts; half of them set the threshold so that ``precision`` of what exceeds it is positive."""
    rows: list[list[list[float]]] = [[], []]
    labels: list[list[bool]] = [[], []]
    for n, text in enumerate(texts):
        known = _covered(text, base_spans(text))
        for span in candidates(text):
            label = _label(text, span, known)
            if label is not None:
                rows[n % 2].append(features(text, span))
                labels[n % 2].append(label)
            bare = COUNTRY.sub("", text[span[1] : span[2]])
            if label and _is_national(bare):  # the format tells without the words around it and the country code
                rows[n % 2].append(features(f" {bare} ", ("number", 1, 1 + len(bare))))
                labels[n % 2].append(True)
    x, y = np.array(rows[0], float), np.array(labels[0], float)
    if not len(x) or not len(rows[1]) or y.min() == y.max():
        return PiiModel()
    start, trees = fit_boosted_trees(x, y)
    model = PiiModel(start, tuple(trees))
    scores = np.array([model.score(r) for r in rows[1]])
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(np.array(labels[1])[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    threshold = max(0.0, float(scores[order][good[-1]])) if len(good) else float("inf")
    return PiiModel(start, tuple(trees), threshold)


def _worth_reading(text: Column) -> Column:
    """The text where it may hold a span."""
    return F.when(text.rlike(WORTH_READING), text)


def sample_texts(docs: DataFrame, rows: int = 4000, key: str = "doc_id", text: str = "text") -> list[str]:
    """At most ``rows`` texts that may hold personal data, chosen by a hash of the key."""
    total = docs.count()
    share = F.pmod(F.xxhash64(key), F.lit(1000)) < 1000 * min(1.0, 20 * rows / max(1, total))
    found = docs.where(share & F.col(text).rlike(WORTH_READING)).orderBy(F.xxhash64(key), key, text).limit(rows)
    return sorted(found.select(F.col(text).alias("t")).toArrow().column("t").to_pylist())


def with_spans(docs: DataFrame, model: PiiModel, text: str = "text", spans: str = "spans") -> DataFrame:
    """Adds an array of (kind, start, end), in code points, end exclusive; empty for null texts."""

    @pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = (model.spans(t) for t in texts)
            yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found])

    return docs.withColumn(spans, find(_worth_reading(F.col(text))))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span, or run of overlapping ones, replaced by its first kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data replaced in ``text``; null stays null."""

    @pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            spans = [model.spans(t) for t in texts]
            yield pd.Series([redacted(t, s) if s else None for t, s in zip(texts, spans, strict=True)], dtype=object)

    return docs.withColumn(text, F.coalesce(clean(_worth_reading(F.col(text))), F.col(text)))
