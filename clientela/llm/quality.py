"""Text quality by a factorisation machine over hashed words and statistics of the text's structure.

Besides one weight per feature, the machine has a weight for every pair of features, given by the
product of two short vectors.  The sum over all pairs is half the difference of the squared sum and
the sum of squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm import hashing
from clientela.llm.labelled import labelled_sample

#: Labelled documents that the machine is fitted on.
SAMPLE_DOCUMENTS = 12_000
WORD_FEATURES = 4096
RANK = 8
EPOCHS = 12
BATCH = 128
STATISTICS = 16


def statistics(text: bytes, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Structure of a text: its length, and how its characters, words and lines are made up."""
    data = np.frombuffer(text, dtype=np.uint8)
    n, count = max(1, len(data)), max(1, len(words))
    kinds = np.bincount(data, minlength=256)
    lines = [line for line in text.split(b"\n") if line]
    last = data[ends - 1] if len(ends) else data[:0]
    ends_in_sign = ((last >= 33) & (last <= 47) | (last == 124)) & (last != 44) & (last != 46)
    return np.array([
        np.log1p(len(data)), np.log1p(len(words)), kinds[65:91].sum() / n, kinds[97:123].sum() / n, kinds[48:58].sum() / n,
        (kinds[33:48].sum() - kinds[44] - kinds[46] + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / n,
        kinds[128:].sum() / n, (kinds[44] + kinds[46]) / count, (ends - starts).mean() if len(words) else 0, (ends - starts).std() if len(words) else 0,
        len(np.unique(words)) / count, ends_in_sign.sum() / count, np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)),
        np.log1p(max(map(len, lines), default=0)), (kinds.max() / n),
    ])


def features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed word features with their values, of length 1 together, and the text's statistics."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, starts, ends = hashing.words(data)
    at, times = np.unique((words >> np.uint64(52)).astype(np.int64), return_counts=True)
    value = np.log1p(times)
    return at, value / max(1e-9, np.sqrt((value**2).sum())), statistics(data, words, starts, ends)


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def inputs(self, at: np.ndarray, value: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((stats - self.mean) / self.spread, -4, 4) / 4
        return np.concatenate([at, WORD_FEATURES + np.arange(STATISTICS)]), np.concatenate([value, scaled])

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        at, x = self.inputs(*features(text))
        factors = self.vectors[at] * x[:, None]
        pairs = (factors.sum(axis=0) ** 2 - (factors**2).sum(axis=0)).sum() / 2
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at] @ x + pairs, -30, 30))))


def fit_quality(documents: DataFrame, labels: DataFrame, usable: Column, limit: int = SAMPLE_DOCUMENTS) -> Machine:
    """Fit the machine on at most ``limit`` documents whose ``labels.quality`` may be used.

    The sample's features, not its texts, come to the driver.
    """

    def extract(batches):
        for batch in batches:
            rows = [features(t) for t in batch["text"]]
            yield pd.DataFrame({
                "label": batch["label"], "at": [r[0].astype(np.int32) for r in rows],
                "value": [r[1].astype(np.float32) for r in rows], "stats": [r[2] for r in rows],
            })

    sample = labelled_sample(documents, labels, "quality", usable, limit)
    schema = "label int, at array<int>, value array<float>, stats array<double>"
    table = sample.mapInPandas(extract, schema).toArrow()
    size = WORD_FEATURES + STATISTICS
    random = np.random.default_rng(7)
    machine = Machine(0.0, np.zeros(size), random.normal(0, 0.05, (size, RANK)), np.zeros(STATISTICS), np.ones(STATISTICS))
    label = np.array(table["label"].to_pylist(), dtype=float)
    if len(np.unique(label)) < 2:
        machine.bias = float(np.sign(label.mean() - 0.5) * 4) if len(label) else 0.0
        return machine
    stats = np.array(table["stats"].to_pylist())
    machine.mean, machine.spread = stats.mean(axis=0), stats.std(axis=0) + 1e-6
    rows = [
        machine.inputs(np.asarray(at), np.asarray(value), s)
        for at, value, s in zip(table["at"].to_pylist(), table["value"].to_pylist(), stats, strict=True)
    ]
    order = np.lexsort((stats[:, 1], stats[:, 0], label))  # the same order on every run
    machine.bias = float(np.log(label.mean() / (1 - label.mean())))
    gradients = [np.full(size, 1e-6), np.full((size, RANK), 1e-6)]
    for epoch in range(EPOCHS):
        order = order[random.permutation(len(order))]
        for first in range(0, len(order), BATCH):
            chosen = order[first : first + BATCH]
            x = np.zeros((len(chosen), size))
            for i, row in enumerate(chosen):
                x[i, rows[row][0]] = rows[row][1]
            sums, squares = x @ machine.vectors, (x**2) @ (machine.vectors**2)
            raw = machine.bias + x @ machine.weights + (sums**2 - squares).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[chosen]) / len(chosen)
            slope = x.T @ error + 1e-5 * machine.weights
            slopes = x.T @ (error[:, None] * sums) - ((x**2).T @ error)[:, None] * machine.vectors + 1e-4 * machine.vectors
            for total, step, target in ((gradients[0], slope, machine.weights), (gradients[1], slopes, machine.vectors)):
                total += step**2
                target -= 0.1 * step / np.sqrt(total)
            machine.bias -= 0.1 * error.sum()
    return machine


def score_quality(documents: DataFrame, machine: Machine) -> DataFrame:
    """Add ``quality``, from 0 to 1, to every row of ``documents``; only ``text`` is read.

    Null and empty texts are scored by their statistics.
    """
    score = F.pandas_udf(lambda texts: pd.Series([machine.score(t) for t in texts], dtype=float), "double")
    return documents.withColumn("quality", score("text"))
