"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one that adds
what sets toxic text apart. Every window of a text is compressed with both. A
window that is clearly shorter with the toxic dictionary speaks for toxicity;
thresholds on these differences are calibrated on rows that trained neither
dictionary.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Words in one window.
WINDOW = 8

#: Byte differences between the two compressed lengths that count as evidence.
THRESHOLDS = (2, 3, 4, 5, 6, 7, 8, 10)


def windows(text: str | None, size: int = WINDOW) -> list[bytes]:
    """The whole text in runs of ``size`` words; one blank window if it has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return [b" " + b" ".join(words[i : i + size]) + b" " for i in range(0, max(1, len(words)), size)]


def _stems(text: str) -> set[bytes]:
    out = set()
    for word in set((text or "").encode("utf-8", "replace").lower().split()):
        out.add(b" " + word + b" ")
        out.update(b" " + word[:n] for n in range(4, min(8, len(word))))
    return out


def _telling_stems(toxic: Sequence[str], ordinary: Sequence[str], size: int) -> bytes:
    """Words and word beginnings that many toxic texts and few ordinary ones hold, the most telling last."""
    inside = Counter(s for t in toxic for s in _stems(t))
    outside = Counter(s for t in ordinary for s in _stems(t) if s in inside)
    weights = {}
    for stem, n in inside.items():
        if n >= 6:
            a, b = n + 0.5, outside[stem] + 0.5
            odds = np.log(a / (len(toxic) + 1)) - np.log(b / (len(ordinary) + 1)) - 1.5 * np.sqrt(1 / a + 1 / b)
            if odds > 0.7:
                weights[stem] = odds
    return b"".join(sorted(weights, key=lambda s: (weights[s], s)))[-size:]


def _compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTOPT,
        min_match=3,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=4,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=content).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the calibrated thresholds."""

    ordinary: bytes
    toxic: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[str | None], float]:
        evidence = _evidence(self.ordinary, self.toxic)

        def score(text: str | None) -> float:
            x = np.append((evidence(text) - self.mean) / self.spread, 1.0)
            return float(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))))

        return score


def _evidence(ordinary: bytes, toxic: bytes) -> Callable[[str | None], np.ndarray]:
    plain, marked = _compressor(ordinary), _compressor(toxic)

    def of(text: str | None) -> np.ndarray:
        gains = np.array([len(plain(w)) - len(marked(w)) for w in windows(text)])
        n, top = len(gains), np.sort(gains)[::-1]
        above = np.array([(gains >= t).sum() for t in THRESHOLDS])
        spread = [np.log(n), top[0], top[:2].mean(), top[:4].mean(), gains.mean()]
        return np.concatenate([spread, np.log((above + 0.1) / (n + 1)), above > 0])

    return of


def fit_toxicity(
    texts: Sequence[str], toxic: Sequence[int], share: float | None = None, max_windows: int = 150_000
) -> ToxicityModel:
    """Learns from labelled texts: every second one trains the dictionaries, the others calibrate.

    ``share`` is the toxic share of the texts to score. A balanced sample would
    otherwise overstate every score; by default the sample's own share counts.
    The ordinary dictionary learns from at most ``max_windows`` windows, taken
    evenly from all texts. With fewer than 20 texts of either label there is nothing to learn from,
    and every text scores the toxic share (0 without any text).
    """
    labels = np.array([int(x) for x in toxic], dtype=int)
    bad = [t for t, y in zip(texts, labels, strict=True) if y]
    good = [t for t, y in zip(texts, labels, strict=True) if not y]
    if min(len(bad), len(good)) < 20:
        share = np.clip(labels.mean() if share is None and len(labels) else share or 0.0, 1e-9, 1 - 1e-9)
        size = 5 + 2 * len(THRESHOLDS)
        weights = np.append(np.zeros(size), np.log(share / (1 - share)))
        return ToxicityModel(b" " * 8, b" " * 8, np.zeros(size), np.ones(size), weights)
    samples = [w for t in good[::2] for w in windows(t)]
    if len(samples) > max_windows:
        samples = [samples[n * len(samples) // max_windows] for n in range(max_windows)]
    try:
        ordinary = zstandard.train_dictionary(32_768, samples).as_bytes()[-30_000:]
    except zstandard.ZstdError:  # too little text for the trainer
        ordinary = b"".join(samples)[-30_000:]
    marked = ordinary + _telling_stems(bad[::2], good[::2], 1500)
    evidence = _evidence(ordinary, marked)
    x = np.array([evidence(t) for t in bad[1::2] + good[1::2]])
    y = np.r_[np.ones(len(bad[1::2])), np.zeros(len(good[1::2]))]
    mean, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 0.1)
    x = np.c_[(x - mean) / spread, np.ones(len(x))]
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton's method for a logistic fit with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
    if share is not None:
        weights[-1] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return ToxicityModel(ordinary, marked, mean, spread, weights)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, learn: Column, rows: int = 6000, key: str = "doc_id", text: str = "text"
) -> tuple[list[str], list[int], float]:
    """At most ``rows`` texts of each label from the rows that ``learn`` admits, chosen by a hash of the key.

    Returns texts, labels and the toxic share of all admitted rows. Only this
    bounded sample reaches the driver. Null labels are left out.
    """
    known = labels.where(learn & F.col("toxic").isin(0, 1)).select(F.col(key).alias("_id"), "toxic")
    chosen = known.where("toxic = 1").orderBy(F.xxhash64("_id"), "_id").limit(rows)
    chosen = chosen.unionAll(known.where("toxic = 0").orderBy(F.xxhash64("_id"), "_id").limit(rows))
    found = docs.join(F.broadcast(chosen), F.col(key) == F.col("_id"))
    table = found.select(F.col("_id"), F.col(text).alias("t"), "toxic").toArrow().to_pylist()
    table.sort(key=lambda r: (r["_id"], r["t"] or ""))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    return [r["t"] or "" for r in table], [r["toxic"] for r in table], share


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Adds the column ``score`` from 0 to 1, replacing one of that name; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        rate = shared.value.scorer()
        for texts in batches:
            yield pd.Series([rate(t) for t in texts], dtype="float64")

    return docs.withColumn(score, of(F.col(text)))
