"""Toxicity of texts whose toxic words may be disguised.

Disguised words are read as a noisy channel: digits and signs stand for letters,
letters are repeated, or spaces set them apart. All readings of such a word form
a lattice of characters, and the Viterbi path under a character language model
of the whole corpus is taken as what was meant. Restored texts are scored by
words and word beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import filter_rows, held_out, labelled_sample, map_rows
from ledgerlens.llm.charmodel import CLASSES, count_grams, log_probabilities

# Signs that stand for letters.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
STEM = 5


def table(change) -> bytes:
    return bytes(change(chr(b).lower(), b) for b in range(256))


# Plain words: anything but letters parts them. Tokens: signs in LEET stay. Skeletons: all readings look alike.
PLAIN = table(lambda c, b: b if b >= 128 else ord(c) if c.isalpha() else 32)
TOKENS = table(lambda c, b: b if b >= 128 else ord(c) if c.isalpha() or c in LEET else 32)
SKELETON = table(lambda c, b: b if b >= 128 else ord(LEET.get(c, c)[0].replace("l", "i"))
                 if c.isalpha() or c in LEET else 32)
ENDING = re.compile(rb"[!|]+(?![^ ])")  # signs that end a token are punctuation
SPACED = re.compile(rb"(?<![^ ])[^ ](?: +[^ ]){2,}(?![^ ])")
WIDE = re.compile(rb"  +")  # may part spaced words


def skeleton(text: bytes) -> bytes:
    """What all disguises of a word have in common: signs as letters, repeats once."""
    c = np.frombuffer(text.translate(SKELETON), np.uint8)
    return c[np.append(True, c[1:] != c[:-1])[:len(c)]].tobytes()


def features(text: bytes) -> set[bytes]:
    """Words of a text, and ``^`` with the first bytes of longer ones."""
    words = set(text.translate(PLAIN).split())
    return words | {b"^" + w[:STEM] for w in words if len(w) > STEM}


def lattice(token: bytes, spaced: bool = False) -> list[tuple[bytes, ...]]:
    """The possible readings of each character of a token; spaced letters may also end a word."""
    slots: list[tuple[bytes, ...]] = []
    before = None
    for c in token:
        if c == 32:
            continue
        letters = tuple(x.encode() for x in LEET.get(chr(c), "")) or (bytes([c]),)
        if slots and spaced:
            slots.append((b"", b" "))
        slots.append((b"", *letters) if c == before else letters)
        before = c
    return slots


def viterbi(slots: list[tuple[bytes, ...]], model: np.ndarray, bonus: float) -> bytes:
    """The likeliest path through a lattice.

    ``bonus``, the model's usual loss for a character, is given back for each
    one, so that longer readings are not at a disadvantage.
    """
    # Of each state the score, and the last piece after the path before it.
    best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
    for slot in [*slots, (b" ",)]:
        step: dict[int, tuple[float, tuple | None]] = {}
        for state, (score, said) in best.items():
            for piece in slot:
                at, now = state, score
                for c in piece:
                    gram = at << 5 | CLASSES[c]
                    now, at = now + float(model[gram]) + bonus, gram & 0x7FFF
                if at not in step or now > step[at][0]:
                    step[at] = now, (said, piece) if piece else said
        best = step
    path, pieces = max(best.values(), key=lambda b: b[0])[1], []
    while path:
        path, piece = path
        pieces.append(piece)
    return b"".join(reversed(pieces)).strip()


@dataclass
class ToxicWords:
    """A character model and the toxic features with their log-odds."""

    model: np.ndarray
    weights: dict[bytes, float]
    known: list[bytes]  # whole words that carry weight, alone or by their beginning
    prior: float
    skeletons: set[bytes] = field(init=False)
    beginnings: dict[int, set[bytes]] = field(init=False)  # skeletons of weighted beginnings by length

    def __post_init__(self):
        self.skeletons = {skeleton(w) for w in self.known}
        self.beginnings = {}
        for begin in (skeleton(f[1:]) for f in self.weights if f[:1] == b"^"):
            self.beginnings.setdefault(len(begin), set()).add(begin)
        seen = self.model > np.log(1 / 32)
        self.bonus = float(-self.model[seen].mean()) if seen.any() else 0.0

    def suspect(self, skeletons: list[bytes]) -> bool:
        """Whether any skeleton is that of a known word or starts like a weighted beginning."""
        return not self.skeletons.isdisjoint(skeletons) or any(
            not some.isdisjoint([s[:n] for s in skeletons]) for n, some in self.beginnings.items())

    def hidden(self, text: bytes) -> set[bytes]:
        """Words restored from disguises.

        A token can only be restored to a word with its own skeleton, so only
        those that may give a known word or a weighted beginning are decoded.
        """
        tokens, out = text.translate(TOKENS), []
        if b"!" in tokens or b"|" in tokens:
            tokens = ENDING.sub(b"", tokens)
        if self.suspect(skeleton(tokens).split()):
            out += [viterbi(lattice(t), self.model, self.bonus) for t in set(tokens.split())
                    if (not t.isalpha() or re.search(rb"(.)\1", t)) and self.suspect([skeleton(t)])]
        for m in SPACED.finditer(tokens):
            parts = WIDE.split(m[0])
            readings = {m[0], *(p for p in parts if len(p) > 4)}
            out += [viterbi(lattice(r, True), self.model, self.bonus) for r in readings]
        return features(b" ".join(out)) if out else set()

    def score(self, text: str) -> float:
        plain = text.lower().encode("utf-8", "surrogatepass")
        found = self.weights.keys() & (features(plain) | self.hidden(plain))
        return 1 / (1 + math.exp(-min(50.0, self.prior + sum(self.weights[f] for f in found))))


def evidence(toxic: int, clean: int, base: float) -> float:
    """Log-likelihood ratio of a feature's labels against the usual share of toxic ones."""
    n = toxic + clean
    return toxic * math.log(toxic / (n * base)) + (clean * math.log(clean / (n * (1 - base))) if clean else 0.0)


def select(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 500) -> np.ndarray:
    """Columns that a logistic regression with non-negative, sparse weights keeps.

    Copies of a toxic text make all its words look toxic; the regression keeps
    those that explain the labels of other texts too.
    """
    patterns, place = np.unique(rows, axis=0, return_inverse=True)
    n = np.bincount(place.ravel(), minlength=len(patterns)) / len(rows)
    toxic = np.bincount(place.ravel(), labels, len(patterns)) / len(rows)
    patterns = patterns.astype(np.float32)
    w, m, v = (np.zeros(patterns.shape[1] + 1, np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        miss = n / (1 + np.exp(-(patterns @ w[:-1] + w[-1]))) - toxic
        slope = np.append(miss.astype(np.float32) @ patterns + penalty, miss.sum()).astype(np.float32)
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope * slope
        w -= 0.1 * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)
        w[:-1] = np.maximum(w[:-1], 0)
    return np.flatnonzero(w[:-1] > 0.05)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most_features: int = 2_000) -> ToxicWords:
    """Learn from at most ``sample_rows`` labelled documents; the character model covers all of ``docs``.

    Features are counted on the executors. The ``most_features`` with the
    clearest evidence are candidates, and only which of them each sampled
    document has comes to the driver. Without any toxic label, nothing is toxic.
    """
    model = log_probabilities(count_grams(docs)[0])
    sample = labelled_sample(docs, labels, "toxic", sample_rows).checkpoint()
    totals = dict(sample.groupBy("label").count().collect())
    n_toxic, n_clean = totals.get(1, 0), totals.get(0, 0)
    base = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    prior = math.log(base / (1 - base))

    def count():
        def work(texts, marks):
            df = [Counter(), Counter()]
            for text, mark in zip(texts, marks):
                df[mark].update(features(text.lower().encode("utf-8", "surrogatepass")))
            words = list(df[0].keys() | df[1].keys())
            return words, [df[1][w] for w in words], [df[0][w] for w in words]
        return work
    counts = (map_rows(sample, count, "feature binary, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic > 1 AND toxic > 1.5 * clean"))
    p = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    ratio = (F.col("toxic") * F.log(p / base)
             + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - p) / (1 - base))).otherwise(0.0))
    found = counts.orderBy(ratio.desc(), "feature").limit(most_features).collect()
    found = [r for r in found if evidence(r.toxic, r.clean, base) > 5]
    names = [bytes(r.feature) for r in found]
    if not names:
        return ToxicWords(model, {}, [], prior)

    column = {f: i for i, f in enumerate(names)}

    def look():
        def work(texts, marks):
            has = [features(t.lower().encode("utf-8", "surrogatepass")) for t in texts]
            return marks, [sorted(column[f] for f in h & column.keys()) for h in has]
        return work
    seen = map_rows(sample, look, "label int, has array<int>").collect()
    rows = np.zeros((len(seen), len(names)), bool)
    for i, r in enumerate(seen):
        rows[i, r.has] = True
    kept = select(rows, np.array([r.label for r in seen]))
    weights = {names[i]: math.log((found[i].toxic + 0.5) / (n_toxic + 1) * (n_clean + 1) / (found[i].clean + 0.5))
               for i in kept}
    known = [f for f in names if f[:1] != b"^" and (f in weights or b"^" + f[:STEM] in weights)]
    return ToxicWords(model, weights, known, prior)


def score(docs: DataFrame, words: ToxicWords) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    return map_rows(docs.select("doc_id", "text"), lambda: lambda ids, texts: (
        ids, [shared.value.score(t or "") for t in texts]), "doc_id long, score double")


def keep_clean(docs: DataFrame, words: ToxicWords, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    return filter_rows(docs, lambda: lambda texts: [shared.value.score(t or "") < threshold for t in texts], "text")


def toxicity(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
