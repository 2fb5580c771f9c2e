"""A bounded sample of labelled documents, and measures of a fit."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out from learning.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for measuring: CRC-32 of the id's digits divides by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label of about ``most`` labelled documents at most, drawn by a hash of the id; none that is held out."""
    usable = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    n = usable.count()
    if n > most:
        usable = usable.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 20)) < int((1 << 20) * most / n))
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id")  # bounded by ``most``


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of logits under which held-back labels are likeliest."""
    def loss(t: float) -> float:
        return float(np.mean(np.logaddexp(0, logits / t) - labels * logits / t))

    return min(np.geomspace(0.25, 8, 61).tolist(), key=loss) if len(logits) else 1.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Adam steps for a dictionary of arrays, changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.step = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def __call__(self, slopes: dict[str, np.ndarray]) -> None:
        self.step += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)
