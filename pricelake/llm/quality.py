"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Each passage is encoded
from statistics of its characters and words; a gated attention layer, learned from the
document labels alone, weighs the passages, and the weighted sum of their encodings is scored.
A single bad passage can so decide about a document without being labelled itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 60
# Labelled documents that a model is fitted on at most.
SAMPLE_DOCUMENTS = 4000
SYMBOLS = b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"
KINDS = [b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".,", SYMBOLS, b"|", b"!", b"\n"]


def passages(text: str | None) -> np.ndarray:
    """One row of statistics per passage of ``PASSAGE_WORDS`` words; at least one row."""
    found = (text if isinstance(text, str) else "").encode("utf-8", "replace").split(b" ")
    rows = []
    for at in range(0, len(found), PASSAGE_WORDS):
        part = found[at : at + PASSAGE_WORDS]
        joined, n = b" ".join(part), len(part)
        size = max(len(joined), 1)
        shares = [(len(joined) - len(joined.translate(None, kind))) / size for kind in KINDS]
        repeats = sum(map(bytes.__eq__, part[1:], part)) / n
        rows.append([*shares, repeats, len(set(part)) / n, min(size / n, 40) / 10, n / PASSAGE_WORDS])
    return np.array(rows, np.float32)


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the scoring layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        starts = np.cumsum([0, *(len(b) for b in bags[:-1])])
        return _forward(self.weights, (np.concatenate(bags) - self.mean) / self.scale, starts)["p"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """``starts``: where each bag begins in ``x``."""
    bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    t, g = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
    s = (t * g) @ w["attend"]
    e = np.exp(s - np.maximum.reduceat(s, starts)[bag])
    a = e / np.add.reduceat(e, starts)[bag]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"])}


def fit_bags(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 800, batch: int = 128, seed: int = 7) -> AttentionModel:
    """Fit by Adam on the log loss, both labels weighing the same in total.

    Each step looks at ``batch`` bags, and every bag has its turn before one comes again, so the
    time does not grow with the number of bags.
    """
    every = np.concatenate(bags).astype(np.float64)
    mean, scale = every.mean(axis=0), every.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    shapes = {"encode": (every.shape[1], hidden), "encode_bias": (hidden,), "look": (hidden, hidden), "gate": (hidden, hidden),
              "attend": (hidden,), "score": (hidden,), "bias": ()}
    w = {k: rng.standard_normal(s) * (0.3 if len(s) else 0) for k, s in shapes.items()}
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    positive = labels == 1
    share = np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9))
    turns = np.empty(0, int)
    for step in range(1, steps + 1):
        if not len(turns):
            turns = rng.permutation(len(bags))
        chosen, turns = turns[:batch], turns[batch:]
        part = [bags[k] for k in chosen]
        x, starts = (np.concatenate(part) - mean) / scale, np.cumsum([0, *(len(b) for b in part[:-1])])
        f = _forward(w, x, starts)
        bag, h, t, g, a = (f[k] for k in ("bag", "h", "t", "g", "a"))
        d = share[chosen] * (f["p"] - positive[chosen]) / len(chosen)
        dz = d[:, None] * w["score"]
        pull = (dz[bag] * h).sum(axis=1)
        ds = a * (pull - np.add.reduceat(a * pull, starts)[bag])
        dtg = ds[:, None] * w["attend"]
        dt, dg = dtg * g * (1 - t**2), dtg * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h**2)
        slopes = {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ dg,
                  "attend": (t * g).T @ ds, "score": f["z"].T @ d, "bias": d.sum()}
        # Shorter steps towards the end, so that the last bags seen do not sway the model.
        rate = 0.02 * (1 - (step - 1) / steps)
        for k, slope in slopes.items():
            slope = slope + 1e-5 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-9)
    return AttentionModel(mean, scale, w)


def sampled_texts(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """``text`` and ``label`` of at most ``sample`` labelled documents, chosen by a hash of the
    id. Rows with a null id or label teach nothing; a document labelled twice has its larger label."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel | None:
    """Learn ``labels.quality`` from the texts of at most ``sample`` labelled documents; None
    if no document is labelled. Passages are encoded by the executors; the fitting, whose input
    is bounded by ``sample``, runs where this is called."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"label": rows["label"], "bag": [passages(t).tobytes() for t in rows["text"]]})

    texts = sampled_texts(docs, labels, "quality", sample)
    rows = texts.mapInPandas(encode, "label int, bag binary").toPandas().sort_values(["label", "bag"])
    if rows.empty:
        return None
    width = len(passages("")[0])
    return fit_bags([np.frombuffer(b, np.float32).reshape(-1, width) for b in rows["bag"]], rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row, from the text alone.

    A null or empty text is scored as one empty passage; without a model every score is 0.5.
    """

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                scores = model.score([passages(t) for t in part["text"]]) if model else np.full(len(part), 0.5)
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "score": scores})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(of, f"doc_id {kind}, score double")
