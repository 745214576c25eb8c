"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

The features are the words of a text and their beginnings, hashed, with how often they occur, so
that families of word forms count as well as single words. One weight per feature is shared by
all grades; ordered thresholds cut the resulting score into grades, and the expected grade is
reported as severity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from pricelake.llm.quality import sampled_texts

GRADES = 3
# Labelled documents that the regression is fitted on at most.
SAMPLE_DOCUMENTS = 6000
# What only one sampled document contains says nothing about others.
MIN_DOCUMENTS = 2
# Features are numbered by hashes of so many bits.
HASH_BITS = 20
# Lengths in bytes of the word beginnings that are features of their own.
BEGINNINGS = range(3, 11)
# Bytes of words that are hashed for all words together; longer words are hashed on one by one.
WORD_BYTES = 32
# Bytes of text whose features are computed at once.
TEXT_BYTES = 2_000_000
# Values that a step of the regression multiplies at once.
VALUES_AT_ONCE = 500_000
# Bytes of a text as words need them: A to Z in lower case, ASCII signs as spaces.
FOLDED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text has which feature how often: three arrays, ordered by text and feature.
    ``texts`` are in the form that ``folded`` gives."""
    joined = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(joined != 32)) + 1
    start, length = edges[::2], edges[1::2] - edges[::2]
    text = np.searchsorted(np.cumsum([1, *(len(t) + 1 for t in texts)]), start, side="right").astype(np.uint64) - np.uint64(1)
    odd, bits = np.uint64(0x9E3779B97F4A7C15), np.uint64(HASH_BITS)
    hashed, live, found = np.zeros(len(start), np.uint64), np.arange(len(start)), []
    number = lambda at, h: text[at] << bits | h * odd >> np.uint64(64) - bits
    for k in range(WORD_BYTES):
        live = live[length[live] > k]
        h = (hashed[live] ^ joined[start[live] + k]) * odd
        hashed[live] = h = h ^ h >> np.uint64(29)
        if k + 1 in BEGINNINGS:
            found.append(number(live, h))
    for word in live[length[live] > WORD_BYTES]:
        rest = joined[start[word] + WORD_BYTES : start[word] + length[word]].tobytes()
        hashed[word] ^= np.uint64(int.from_bytes(hashlib.blake2b(rest, digest_size=8).digest(), "little"))
    found.append(number(slice(None), (hashed ^ length.astype(np.uint64)) * odd))
    keys, times = np.unique(np.concatenate(found), return_counts=True)
    return (keys >> bits).astype(np.int64), (keys & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int32), times


def folded(text: str | None) -> bytes:
    return (text if isinstance(text, str) else "").encode("utf-8", "replace").translate(FOLDED)


def in_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """The rows in order, about ``TEXT_BYTES`` at a time, each part with its folded texts."""
    for rows in batches:
        texts = [folded(t) for t in rows["text"]]
        piece = np.cumsum([0, *map(len, texts)])[:-1] // TEXT_BYTES
        for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(piece)) + 1):
            if len(at):
                yield rows.iloc[at], [texts[k] for k in at]


@dataclass
class OrdinalModel:
    """A weight per feature and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: list[bytes]) -> np.ndarray:
        """For each text and threshold the probability that the text's grade lies above it."""
        text, feature, times = features(texts)
        total = np.bincount(text, np.log1p(times) * self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.clip(self.thresholds - total[:, None], -40, 40)))


def fit_ordinal(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int, size: int, steps: int = 200, decay: float = 1e-4):
    """Weights and thresholds by Adam on the ordinal log likelihood; thresholds stay ordered
    because only the logarithms of their distances are free. ``value`` holds what is not 0 of the
    ``size`` features of each text."""
    known = np.flatnonzero(np.bincount(feature, minlength=size))
    place, n = np.zeros(size, np.int32), len(known)
    place[known] = np.arange(n)
    feature = place[feature]
    parts = [slice(at, at + VALUES_AT_ONCE) for at in range(0, len(value), VALUES_AT_ONCE)]
    free = np.zeros(n + grades - 1)
    first, second = np.zeros_like(free), np.zeros_like(free)
    free[n] = 1.0
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        gaps = np.exp(free[n + 1 :])
        cuts = np.concatenate([[-np.inf], free[n] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        total = np.zeros(len(grade))
        for k in parts:
            total += np.bincount(text[k], value[k] * free[feature[k]], minlength=len(grade))
        below = 1 / (1 + np.exp(np.clip(total[:, None] - cuts, -40, 40)))
        slope = below * (1 - below)
        slope[:, [0, -1]] = 0
        p = np.maximum(below[rows, grade + 1] - below[rows, grade], 1e-12)
        upper, lower = slope[rows, grade + 1] / p, slope[rows, grade] / p
        by_cut = np.zeros(grades + 1)
        np.add.at(by_cut, grade + 1, -upper)
        np.add.at(by_cut, grade, lower)
        by_cut = by_cut[1:-1] / len(grade)
        by_feature, pull = np.zeros(n), (upper - lower) / len(grade)
        for k in parts:
            by_feature += np.bincount(feature[k], value[k] * pull[text[k]], minlength=n)
        down = np.concatenate([by_feature + decay * free[:n], [by_cut.sum()], gaps * by_cut[::-1].cumsum()[::-1][1:]])
        first, second = 0.9 * first + 0.1 * down, 0.999 * second + 0.001 * down**2
        free = free - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    weights = np.zeros(size)
    weights[known] = free[:n]
    return weights, free[n] + np.concatenate([[0], np.cumsum(np.exp(free[n + 1 :]))])


def fit_features(rows: pd.DataFrame, label: np.ndarray, grades: int) -> OrdinalModel:
    """Learn from labelled texts, of which some are toxic and some not. ``rows`` holds the bytes
    of each text's features and values, and is emptied so that they are held only once.

    Each feature enters in proportion to how surely it tells toxic texts from others, so that the
    many that do not cannot drown the few that do.
    """
    text = np.repeat(np.arange(len(rows), dtype=np.int32), rows["feature"].str.len() // 4)
    feature = np.frombuffer(b"".join(rows.pop("feature")), np.int32)
    value = np.frombuffer(b"".join(rows.pop("value")), np.float16)
    size, bad = 1 << HASH_BITS, np.flatnonzero(label > 0)
    documents = np.bincount(feature, minlength=size)
    used = documents[feature] >= MIN_DOCUMENTS
    text, feature, value = text[used], feature[used], value[used].astype(np.float32)
    toxic, clean = (np.bincount(feature[part], value[part], minlength=size) for part in (label[text] > 0, label[text] <= 0))
    odds = np.log((toxic + 0.5) / (clean + 0.5) * (len(label) - len(bad)) / len(bad))
    telling = np.where(documents >= MIN_DOCUMENTS, np.abs(odds) * np.sqrt(documents), 0)
    telling /= max(telling.max(), 1e-9)
    value *= telling[feature]
    marked = odds[feature] > 2
    amount = np.bincount(text[marked], value[marked], minlength=len(label))
    grade = np.zeros(len(label), int)
    grade[bad[np.argsort(amount[bad], kind="stable")]] = 1 + np.arange(len(bad)) * (grades - 1) // len(bad)
    weights, thresholds = fit_ordinal(text, feature, value, grade, grades, size)
    return OrdinalModel(weights * telling, thresholds)


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS, grades: int = GRADES) -> OrdinalModel | None:
    """Learn from ``labels.toxic`` (0 or 1); None unless both values occur.

    The labels say whether, not how badly, a document is toxic. Its grade is 0 if it is not;
    toxic documents are put in equal parts into the grades above by how much they contain of
    what tells toxic documents from others. The executors compute the features; the fitting,
    whose input is bounded by ``sample`` documents, runs where this is called.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in in_pieces(batches):
            text, feature, times = features(texts)
            ends = np.searchsorted(text, np.arange(1, len(texts)))
            each = lambda values: [part.tobytes() for part in np.split(values, ends)]
            # Half precision is ample for logarithms of counts and keeps the collected rows small.
            yield pd.DataFrame({"label": rows["label"].to_numpy(), "feature": each(feature), "value": each(np.log1p(times).astype(np.float16))})

    texts = sampled_texts(docs, labels, "toxic", sample)
    rows = texts.mapInPandas(count, "label int, feature binary, value binary").toPandas().sort_values(["label", "feature", "value"])
    label = rows["label"].to_numpy()
    return fit_features(rows, label, grades) if (label > 0).any() and (label <= 0).any() else None


def toxicity_grades(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``doc_id``, ``severity``, ``grade`` and ``score`` of every row, from the text alone.

    ``severity`` is the expected grade, ``grade`` the likeliest and ``score`` the probability
    of any grade above 0. A null or empty text is graded as one without known words; without
    a model everything is 0.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts in in_pieces(batches):
            above = model.above(texts) if model else np.zeros((len(rows), 1))
            each = -np.diff(np.column_stack([np.ones(len(rows)), above, np.zeros(len(rows))]), axis=1)
            yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "severity": above.sum(axis=1), "grade": each.argmax(axis=1), "score": above[:, 0]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(of, f"doc_id {kind}, severity double, grade int, score double")
