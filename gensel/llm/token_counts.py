"""Counts the tokens of texts without merging the words that are one token anyway.

Most words of ordinary text are in the vocabulary as a whole. Which of its
strings come out as a single token when they stand alone is proved once, by
encoding each of them with the tokenizer itself. A word found among them counts
as one; only the rest goes through the merges.

Words are split here by the tokenizer's own pattern. Whether normalizing and
splitting agree with the tokenizer is checked for every character when it is
first met; a text with a character that fails goes to the tokenizer as a whole.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gensel.llm.common import byte_letters

#: Characters of a text that are split into words together; longer texts are cut before a space.
PART = 1_000_000

#: Parts of texts between spaces whose counts a task remembers, and the longest of them.
REMEMBERED, LONGEST = 500_000, 64


def whole_tokens(definition: str) -> list[str]:
    """The strings of a tokenizer's vocabulary that it encodes as one token when they stand alone."""
    from tokenizers import Tokenizer

    model, letters = json.loads(definition)["model"], byte_letters()
    end = model.get("end_of_word_suffix") or ""
    found = []
    for token in model["vocab"]:
        word = token[: len(token) - len(end)]
        if token.endswith(end) and all(c in letters for c in word):
            try:
                found.append(bytes(letters[c] for c in word).decode())
            except UnicodeDecodeError:
                continue  # a part of a character
    encoded = Tokenizer.from_str(definition).encode_batch(found, add_special_tokens=False)
    return [word for word, e in zip(found, encoded, strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Counts tokens like the tokenizer of ``definition``, whose words are ``whole`` if they are one token."""

    def __init__(self, definition: str, whole: Iterable[str]):
        from tokenizers import Tokenizer, pre_tokenizers

        spec = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.words = regex.compile(steps[0]["pattern"]["Regex"]).findall
        special = "|".join(regex.escape(t["content"]) for t in spec["added_tokens"])
        self.special = regex.compile(special) if special else None
        self.sizes = dict.fromkeys(whole, 1)
        self.whole = len(self.sizes)
        self.known: set[str] = set()
        self.strange: set[str] = set()

    def normal(self, text: str) -> str:
        # Python alone writes a capital sigma at a word's end in another way.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _agrees(self, char: str) -> bool:
        """Whether the tokenizer normalizes and splits the character, alone and beside others, as done here."""
        for text in (char, f"a{char}a", f"1{char}{char}1", f"!{char}!"):
            normal = self.tokenizer.normalizer.normalize_str(text)
            pieces = [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if " ".join(normal.split()) != " ".join(self.normal(text).split()) or pieces != self.words(text):
                return False
        return char.isspace() == (self.words(f"a{char}a") == ["a", "a"])

    def count(self, text: str) -> int:
        if self.special is None:
            return self._count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        new = set(text) - self.known
        if new:
            self.strange |= {c for c in new if not self._agrees(c)}
            self.known |= new
            if self.strange and not self.strange.isdisjoint(new):
                self.known -= self.strange  # so that the next text with one is caught as well
                return self._count_slowly(text)
        total, at = 0, 0
        while at < len(text):
            cut = text.find(" ", at + PART)
            cut = len(text) if cut < 0 else cut
            total += self._count_spaced(self.normal(text[at:cut]))
            at = cut
        return total

    def _count_slowly(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _count_spaced(self, text: str) -> int:
        """Tokens of normal text, whose words never reach across a space."""
        parts = text.split()
        sizes = list(map(self.sizes.get, parts))
        if None not in sizes:
            return sum(sizes)
        rest = [p for p, n in zip(parts, sizes, strict=True) if n is None]
        words = {part: self.words(part) for part in dict.fromkeys(rest)}
        merged = list({w for found in words.values() for w in found if w not in self.sizes})
        count = dict(zip(merged, (len(e.ids) for e in self.merger.encode_batch(merged)), strict=True))
        found = {part: sum(count.get(w) or self.sizes[w] for w in own) for part, own in words.items()}
        if len(self.sizes) > self.whole + REMEMBERED:
            for part in list(self.sizes)[self.whole :]:
                del self.sizes[part]
        self.sizes.update((p, n) for p, n in found.items() if len(p) <= LONGEST)
        return sum(n for n in sizes if n) + sum(map(found.__getitem__, rest))


@lru_cache(maxsize=1)
def _counter(definition: str, whole: tuple) -> TokenCounter:
    return TokenCounter(definition, whole)


def with_token_counts(docs: DataFrame, tokenizer: str, text: str = "text", column: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of every whole text; an input column of that name is replaced.

    ``tokenizer`` is a local definition file whose pre-tokenizer first splits by
    a pattern. No begin, end or other tokens are added; special strings inside a
    text count as the tokenizer reads them. A null text has no tokens. Repeated
    rows are counted one by one, and an empty table stays empty.
    """
    with open(tokenizer, encoding="utf-8") as f:
        definition = f.read()
    # Bounded by the vocabulary, whatever the number of texts.
    shared = docs.sparkSession.sparkContext.broadcast((definition, tuple(whole_tokens(definition))))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(*shared.value)
        return pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(column, count(F.col(text)))
