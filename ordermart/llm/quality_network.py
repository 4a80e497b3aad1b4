"""A small convolutional network over the bytes of a text that estimates its quality.

Filters over four neighbouring bytes respond at every position; their responses
are averaged within overlapping chunks, and the strongest chunk of the whole
text counts for each filter. One more input tells the filters whether the bytes
repeat what stood shortly before. All weights are learned from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAPS, FILTERS, HALF, LOOK_BACK, PIECE = 4, 8, 64, 24, 1 << 18


def _echo(b: np.ndarray) -> np.ndarray:
    """1 where the next four bytes also stood 2 to ``LOOK_BACK`` bytes before, else 0."""
    four = b[:-3].astype(np.uint32)
    for k in (1, 2, 3):
        four |= b[k : len(b) - 3 + k].astype(np.uint32) << np.uint32(8 * k)
    seen = np.zeros(len(four), bool)
    for back in range(2, min(LOOK_BACK, len(four) - 1) + 1):
        seen[back:] |= four[back:] == four[:-back]
    return seen


@dataclass
class QualityNetwork:
    """Weights by name; once prepared, ``score`` gives the probability of label 1."""

    w: dict[str, np.ndarray]
    pairs: tuple[np.ndarray, ...] = ()

    @staticmethod
    def fresh(seed: int) -> QualityNetwork:
        rng = np.random.default_rng(seed)
        return QualityNetwork({
            "bytes": rng.normal(0, 0.2, (TAPS, 256, FILTERS)).astype(np.float32),
            "echo": rng.normal(0, 0.5, FILTERS).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "out": rng.normal(0, 1, FILTERS).astype(np.float32),
            "base": np.zeros(1, np.float32),
        })

    def prepare(self) -> None:
        """Sum the weights for every pair of bytes, so that four bytes take two look-ups."""
        w = self.w["bytes"]
        first = (w[0][None, :] + w[1][:, None] + self.w["bias"]).reshape(-1, FILTERS)
        self.pairs = np.concatenate([first, first + self.w["echo"]]), (w[2][None, :] + w[3][:, None]).reshape(-1, FILTERS)

    def _responses(self, b: np.ndarray, echo: np.ndarray) -> np.ndarray:
        n = len(echo)
        pair = b[:-1].astype(np.intp)
        pair += b[1:].astype(np.intp) << 8
        z = np.take(self.pairs[0], pair[:n] + (echo.astype(np.intp) << 16), axis=0)
        z += np.take(self.pairs[1], pair[2 : n + 2], axis=0)
        return np.maximum(z, 0, out=z)

    def _chunks(self, z: np.ndarray) -> np.ndarray:
        """Mean response in each chunk; neighbouring chunks share half of their bytes."""
        full = len(z) // HALF
        halves = np.ones(HALF, np.float32) @ z[: full * HALF].reshape(full, HALF, FILTERS)
        if full * HALF < len(z):
            halves = np.concatenate([halves, z[full * HALF :].sum(axis=0, keepdims=True)])
        size = np.full(len(halves), HALF, np.float32)
        size[-1] = len(z) - HALF * (len(halves) - 1)
        if len(halves) == 1:
            return halves / size[:, None]
        return (halves[1:] + halves[:-1]) / (size[1:] + size[:-1])[:, None]

    def score(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "surrogatepass") + bytes(TAPS)
        strongest = np.zeros(FILTERS, np.float32)
        for at in range(0, len(data) - TAPS + 1, PIECE):
            b = np.frombuffer(data[at : at + PIECE + HALF + TAPS], np.uint8)
            strongest = np.maximum(strongest, self._chunks(self._responses(b, _echo(b))).max(axis=0))
        return float(1 / (1 + np.exp(-np.clip(strongest @ self.w["out"] + self.w["base"][0], -30, 30))))

    def _slope(self, b: np.ndarray, echo: np.ndarray, label: float, sums: dict[str, np.ndarray]) -> None:
        """Add the loss's slope for one text; only each filter's strongest chunk takes part."""
        z = self._responses(b, echo)
        chunks = self._chunks(z)
        best = chunks.argmax(axis=0)
        top = chunks[best, np.arange(FILTERS)]
        error = 1 / (1 + np.exp(-np.clip(top @ self.w["out"] + self.w["base"][0], -30, 30))) - label
        sums["out"] += error * top
        sums["base"] += error
        for f in range(FILTERS):
            rows = slice(best[f] * HALF, (best[f] + 2) * HALF)
            part = (z[rows, f] > 0) * (error * self.w["out"][f] / len(z[rows]))
            sums["bias"][f] += part.sum()
            sums["echo"][f] += part @ echo[rows]
            for k in range(TAPS):
                sums["bytes"][k, :, f] += np.bincount(b[rows.start + k : rows.start + k + len(part)], part, 256)


def learn_network(sample: pd.DataFrame, *, epochs: int = 5, batch: int = 16, rate: float = 0.02, seed: int = 1) -> QualityNetwork:
    """Fit the network to ``(text, label)`` rows by gradient descent with adaptive steps (Adam).

    Without examples of both labels the network scores every text alike.
    """
    net, rng = QualityNetwork.fresh(seed), np.random.default_rng(seed)
    if sample["label"].nunique() < 2:
        net.w["out"][:] = 0
        net.w["base"][:] = 4 * sample["label"].mean() - 2 if len(sample) else 0
        net.prepare()
        return net
    texts = [np.frombuffer(t.encode("utf-8", "surrogatepass") + bytes(TAPS), np.uint8) for t in sample["text"]]
    echoes = [_echo(b) for b in texts]
    labels = sample["label"].to_numpy()
    mean = {k: np.zeros_like(v) for k, v in net.w.items()}
    square = {k: np.zeros_like(v) for k, v in net.w.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            sums = {k: np.zeros_like(v) for k, v in net.w.items()}
            net.prepare()
            for i in order[at : at + batch]:
                net._slope(texts[i], echoes[i], labels[i], sums)
            step += 1
            for k, w in net.w.items():
                slope = sums[k] / batch
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope**2 - square[k])
                w -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    net.prepare()
    return net


def score_quality(
    docs: DataFrame, network: QualityNetwork, *, id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False
) -> DataFrame:
    """``(id, score)``: the probability of good quality for every row; NULL is an empty text.

    With ``keep_columns`` the score is added to all columns of ``docs``, in place of one of that name.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([network.score(t) for t in batch], dtype="float64")

    return (docs if keep_columns else docs.select(id_col, text_col)).withColumn("score", score(text_col)).select(
        "*" if keep_columns else id_col, *([] if keep_columns else ["score"])
    )
