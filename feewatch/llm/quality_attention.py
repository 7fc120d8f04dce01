"""Document quality by attention over passages (multiple-instance learning).

Only whole documents have labels, but poor quality may sit in a few passages.  Every passage is
encoded, a gated attention network weighs the passages of a document, and the weighted mean is
scored.  Encoder, attention and score are learned together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 100  # words
GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r",
          b"\n", b".,", b"!?", b"#*$%&", b"|<>", b"'\"()-:;"]
KINDS = np.array([next((k for k, g in enumerate(GROUPS) if c in g), len(GROUPS) + (c > 127))
                  for c in range(256)], np.int64)
N_KINDS = len(GROUPS) + 2
FEATURES = N_KINDS + 4


def passages(text: str) -> np.ndarray:
    """A row of features per passage of about 100 words; one row of zeros for a blank text.

    Shares of kinds of characters, words new to the document, words equal to the one before, mean
    word length, and whether there are words at all.
    """
    raw = text.encode()
    words = raw.split()
    if not words:
        return np.zeros((1, FEATURES))
    count = -(-len(words) // PASSAGE)
    codes = np.fromiter(map(crc32, words), np.int64, len(words))
    place = np.arange(len(words)) * count // len(words)
    size = np.bincount(place, minlength=count)
    new = np.bincount(place[np.unique(codes, return_index=True)[1]], minlength=count)
    same = np.bincount(place[1:][codes[1:] == codes[:-1]], minlength=count)
    data = np.frombuffer(raw, np.uint8)
    part = np.arange(len(data)) * count // len(data)
    kinds = np.bincount(part * N_KINDS + KINDS[data], minlength=count * N_KINDS).reshape(count, -1)
    chars = np.maximum(kinds.sum(1, keepdims=True), 1)
    letters = np.fromiter(map(len, words), np.int64, len(words))
    length = np.bincount(place, letters, minlength=count) / size
    return np.hstack([np.sqrt(kinds / chars), (new / size)[:, None], (same / size)[:, None],
                      np.minimum(length / 20, 3)[:, None], np.ones((count, 1))])


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Passages of all texts, and where those of each text begin."""
    parts = [passages(t) for t in texts]
    return np.vstack(parts), np.concatenate(([0], np.cumsum([len(p) for p in parts])[:-1]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Passage encoder, gated attention and document score."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        w, sizes = self.weights, np.diff(np.append(starts, len(x)))
        bag = np.repeat(np.arange(len(starts)), sizes)
        code = np.tanh(x @ w["encode"])
        view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
        energy = (view * gate) @ w["weigh"]
        power = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention = power / np.add.reduceat(power, starts)[bag]
        document = np.add.reduceat(attention[:, None] * code, starts)
        return {"bag": bag, "code": code, "view": view, "gate": gate, "attention": attention,
                "document": document, "score": _sigmoid(document @ w["score"] + w["bias"])}

    def score(self, texts: list[str]) -> np.ndarray:
        return self._forward(*_bags(texts))["score"] if texts else np.zeros(0)

    def _gradient(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict:
        w, f = self.weights, self._forward(x, starts)
        error = (f["score"] - y) / len(y)
        pull = np.outer(error, w["score"])[f["bag"]]
        by_attention = (f["code"] * pull).sum(1)
        mean = np.add.reduceat(f["attention"] * by_attention, starts)[f["bag"]]
        energy = f["attention"] * (by_attention - mean)
        gated = np.outer(energy, w["weigh"])
        view = gated * f["gate"] * (1 - f["view"] ** 2)
        gate = gated * f["view"] * f["gate"] * (1 - f["gate"])
        code = f["attention"][:, None] * pull + view @ w["view"].T + gate @ w["gate"].T
        return {"encode": x.T @ (code * (1 - f["code"] ** 2)), "view": f["code"].T @ view,
                "gate": f["code"].T @ gate, "weigh": (f["view"] * f["gate"]).T @ energy,
                "score": f["document"].T @ error, "bias": np.array(error.sum())}

    @classmethod
    def fit(cls, rows: list[tuple[str, int]], width: int = 16, steps: int = 400,
            rate: float = 0.02, decay: float = 1e-4, seed: int = 0) -> "AttentionModel":
        """Adam on the mean log loss of ``(text, label)`` rows, which the driver holds."""
        rng = np.random.default_rng(seed)
        model = cls({"encode": rng.normal(0, 0.5, (FEATURES, width)),
                     "view": rng.normal(0, 0.3, (width, 8)), "gate": rng.normal(0, 0.3, (width, 8)),
                     "weigh": rng.normal(0, 0.3, 8), "score": rng.normal(0, 0.3, width),
                     "bias": np.array(0.0)})
        if not rows:
            return model
        x, starts = _bags([text for text, _ in rows])
        y = np.array([label for _, label in rows], float)
        mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
        square = {k: np.zeros_like(v) for k, v in model.weights.items()}
        for step in range(1, steps + 1):
            for k, g in model._gradient(x, starts, y).items():
                g = g + decay * model.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                model.weights[k] = model.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
        return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` for every row; null and blank texts are one empty passage."""
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for at in range(0, len(texts), 500):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at:at + 500].astype("Int64"),
                                    "score": model.score(texts[at:at + 500])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scores, "doc_id long, score double")
