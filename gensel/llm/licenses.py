"""Finds licence notices in texts, exact ones and ones with a few edits.

A notice that occurs with at most k edits holds at least one of its k + 1
pieces unchanged (pigeonhole). The pieces locate candidates by exact search, and
only around them does bounded-error matching verify the edits.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: For ``bytes.translate``: A-Z become a-z; all ASCII but letters and digits become spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Notice(NamedTuple):
    phrase: str
    label: str
    edits: int = 0


#: Exact phrases come first; all are in lower case with single spaces.
NOTICES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", 1),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
)


def seeds(notice: Notice) -> list[str]:
    """The phrase in ``edits + 1`` pieces of about equal length."""
    n, size = notice.edits + 1, len(notice.phrase)
    return [notice.phrase[i * size // n : (i + 1) * size // n] for i in range(n)]


class Match(NamedTuple):
    """A notice found: the words it spans (from 0, end exclusive), and the edits it took."""

    label: str
    phrase: str
    first: int
    end: int
    edits: int


class NoticeSearch:
    """Searches one text at a time for a list of notices."""

    def __init__(self, notices: Sequence[Notice] = NOTICES):
        self.notices = [(n, [(s, n.phrase.index(s)) for s in seeds(n)], self._pattern(n)) for n in notices]

    @staticmethod
    def _pattern(notice: Notice):
        phrase = regex.escape(notice.phrase, literal_spaces=True)
        return regex.compile(f"(?<= )(?:{phrase}){{e<={notice.edits}}}(?= )", regex.BESTMATCH) if notice.edits else None

    def find(self, text: str | None) -> tuple[int, list[Match]]:
        """The number of words, and all matches by first word. Overlapping exact places all count."""
        words = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
        line = f" {b' '.join(words).decode('utf-8')} " if words else " "
        found: list[Match] = []
        spaces: list[int] = []

        def words_before(at: int) -> int:
            if not spaces:
                spaces.extend(m.start() for m in re.finditer(" ", line))
            return bisect_left(spaces, at)

        for notice, parts, pattern in self.notices:
            places, at = set(), line.find(f" {notice.phrase} ")
            size = notice.phrase.count(" ") + 1
            while at >= 0:
                first = words_before(at)
                places.add(first)
                found.append(Match(notice.label, notice.phrase, first, first + size, 0))
                at = line.find(f" {notice.phrase} ", at + 1)
            if not pattern:
                continue
            windows = set()
            for part, shift in parts:
                at = line.find(part)
                while at >= 0:
                    start = max(0, at - shift - notice.edits - 1)
                    windows.add((start, start + len(notice.phrase) + 3 * notice.edits + 2))
                    at = line.find(part, at + 1)
            for start, end in sorted(windows):
                m = pattern.search(line, start, min(end, len(line)))
                if m and sum(m.fuzzy_counts):
                    begin = m.end() - len(m.group().lstrip())
                    first = words_before(begin) - 1
                    last = first + m.group().strip().count(" ") + 1
                    if not any(p in places for p in range(first - size + 1, last)):
                        places.add(first)
                        found.append(Match(notice.label, notice.phrase, first, last, sum(m.fuzzy_counts)))
        return len(words), sorted(found, key=lambda m: (m.first, m.end, m.phrase))


def find_notices(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key, n_words, notices``.

    ``notices`` lists (label, phrase, first_word, end_word, start, end, edits);
    start and end are code points of the text. A null or empty text has none.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeSearch(notices)
        for batch in batches:
            rows = []
            for name, value in zip(batch["k"], batch["t"], strict=True):
                n, found = finder.find(value)
                spans = [m.span() for m in WORD.finditer(value)] if found else []
                rows.append(
                    (
                        name,
                        n,
                        [
                            {
                                "label": m.label,
                                "phrase": m.phrase,
                                "first_word": m.first,
                                "end_word": m.end,
                                "start": spans[m.first][0],
                                "end": spans[m.end - 1][1],
                                "edits": m.edits,
                            }
                            for m in found
                        ],
                    )
                )
            yield pd.DataFrame(rows, columns=[key, "n_words", "notices"]).astype({key: batch["k"].dtype})

    found = "label:string,phrase:string,first_word:long,end_word:long,start:long,end:long,edits:int"
    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, notices array<struct<{found}>>"
    return docs.selectExpr(f"`{key}` as k", f"`{text}` as t").mapInPandas(search, schema)
