"""Text quality by a generalised additive model with pairwise interactions.

Each measure of a text (its length, share of signs, repeated words and so on)
is cut into bins, and the model is one lookup table per measure plus one per
chosen pair of measures. Tables are learned by cyclic boosting: a shallow tree
over one measure at a time is fitted to what the others leave unexplained. A
text's score is the sum of its bins' entries, so each part can be read alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import filter_rows, held_out, labelled_sample, map_rows

MEASURES = ["words", "word_length", "letters", "capitals", "digits", "marks", "signs", "same_as_before",
            "distinct_words", "distinct_lines"]
KINDS = np.array([0 if chr(b).islower() or b >= 128 else 1 if chr(b).isupper() else 2 if chr(b).isdigit()
                  else 3 if chr(b) in ".,;:'\"()-?" else 4 if b > 32 else 5 for b in range(256)])


def measures(text: str) -> list[float]:
    """The values of ``MEASURES``; shares are of all characters, words or lines."""
    data = text.encode("utf-8", "surrogatepass")
    small, capital, digit, mark, sign, _ = np.bincount(
        KINDS, np.bincount(np.frombuffer(data, np.uint8), minlength=256), 6) / max(1, len(data))
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    return [np.log1p(len(words)), len(data) / n, small + capital, capital, digit, mark, sign,
            sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.8, len(set(lines)) / len(lines)]


def measured(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and ``values``, the measures of ``text``."""
    types = dict(docs.dtypes)
    return map_rows(docs.select("text", *keep), lambda: lambda texts, *kept: (
        *kept, [measures(t or "") for t in texts]), ", ".join(f"{c} {types[c]}" for c in keep) + ", values array<double>")


def shallow_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A step function over ordered bins that best lowers the loss, as its value in every bin."""
    g, h = (np.concatenate(([0.0], np.cumsum(x))) for x in (slope, weight))

    def gain(lo, hi):
        return (g[hi] - g[lo]) ** 2 / (h[hi] - h[lo] + 1.0)
    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best = max(((gain(lo, at) + gain(at, hi) - gain(lo, hi), at) for lo, hi in zip(cuts, cuts[1:])
                    for at in range(lo + 1, hi)), default=(0, 0))
        if best[0] <= 1e-9:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(hi - lo, -(g[hi] - g[lo]) / (h[hi] - h[lo] + 1.0)) for lo, hi in zip(cuts, cuts[1:])])


@dataclass
class AdditiveModel:
    """Bin edges and tables; ``pairs`` maps two measures to a table over both."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, v, "right") for e, v in zip(self.edges, values.T)]

    def log_odds(self, bins: list[np.ndarray]) -> np.ndarray:
        return (self.base + sum(t[b] for t, b in zip(self.tables, bins))
                + sum(t[bins[i], bins[j]] for (i, j), t in self.pairs.items()))

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(values)), -50, 50)))


def fit(values: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5,
        rate: float = 0.15) -> AdditiveModel:
    """Boost the single tables first, then those of the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in values.T]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), [np.zeros(len(e) + 1) for e in edges], {})
    at = model.bins(values)
    total = model.log_odds(at)

    def left():
        p = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
        return p - labels, p * (1 - p)
    for _ in range(rounds):
        for table, b in zip(model.tables, at):
            slope, weight = left()
            step = rate * shallow_tree(np.bincount(b, slope, len(table)), np.bincount(b, weight, len(table)))
            table += step
            total += step[b]

    def quarters(i, j):
        """The best split of both measures at once: gain and the table of four values."""
        slope, weight = left()
        size = len(model.tables[i]), len(model.tables[j])
        cell = at[i] * size[1] + at[j]
        g, h = (np.zeros((size[0] + 1, size[1] + 1)) for _ in range(2))
        for out, x in ((g, slope), (h, weight)):
            out[1:, 1:] = np.bincount(cell, x, size[0] * size[1]).reshape(size).cumsum(0).cumsum(1)
        parts = [(g, h), (g[:, -1:] - g, h[:, -1:] - h), (g[-1:] - g, h[-1:] - h),
                 (g[-1, -1] - g[:, -1:] - g[-1:] + g, h[-1, -1] - h[:, -1:] - h[-1:] + h)]
        gains = sum(a * a / (b + 1.0) for a, b in parts)
        a, b = np.unravel_index(int(np.argmax(gains)), gains.shape)
        low, high, after, both = (-x[a, b] / (y[a, b] + 1.0) for x, y in parts)
        table = np.where(np.arange(size[0])[:, None] < a, np.where(np.arange(size[1]) < b, low, high),
                         np.where(np.arange(size[1]) < b, after, both))
        return float(gains[a, b]), table
    ranked = sorted(combinations(range(len(edges)), 2), key=lambda p: -quarters(*p)[0])
    model.pairs = {p: np.zeros((len(model.tables[p[0]]), len(model.tables[p[1]]))) for p in ranked[:pairs]}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * quarters(i, j)[1]
            table += step
            total += step[at[i], at[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> AdditiveModel:
    """Fit on the measures of at most ``sample_rows`` labelled documents that are not held out.

    Without labelled documents every score is one half.
    """
    rows = measured(labelled_sample(docs, labels, "quality", sample_rows), "label").toArrow()
    values = np.array(rows["values"].to_pylist(), float).reshape(-1, len(MEASURES))
    if not len(values):
        values, marks = np.zeros((2, len(MEASURES))), np.array([0.0, 1.0])
        return fit(values, marks, rounds=0)
    return fit(values, rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select("doc_id", "text"), lambda: lambda ids, texts: (
        ids, shared.value.score(np.array([measures(t or "") for t in texts])).tolist()), "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return filter_rows(docs, lambda: lambda texts: (shared.value.score(np.array(
        [measures(t or "") for t in texts])) >= threshold).tolist(), "text")


def quality(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
