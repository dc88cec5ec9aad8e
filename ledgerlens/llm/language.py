"""Language of a text by a recurrent network over its bytes.

A gated recurrent network reads pieces of text forwards and another one reads
them backwards. Both states together label every byte with a language, and a
document's probabilities are the mean over all its bytes. The network is small
and written in numpy, trained by backpropagation through time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import held_out, map_rows

PIECE = 64  # bytes read without a break
HIDDEN = 8
LANES = 2048  # pieces read side by side


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def cut(text: bytes) -> np.ndarray:
    """A text as rows of ``PIECE`` bytes, the last one filled up with zeros."""
    n = -(-len(text) // PIECE)
    return np.frombuffer(text.ljust(n * PIECE, b"\0"), np.uint8).reshape(n, PIECE)


class Reader:
    """One direction: ``inputs`` has a row per byte value, ``inner`` turns the state into gates."""

    def __init__(self, inputs: np.ndarray, inner: np.ndarray):
        self.inputs, self.inner = inputs, inner

    def read(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after every byte of ``steps`` (time, lanes); ``keep`` gets what ``learn`` needs."""
        size = len(self.inner)
        state = np.zeros((steps.shape[1], size), self.inner.dtype)
        out = np.empty((*steps.shape, size), self.inner.dtype)
        for t, now in enumerate(steps):
            seen, held = self.inputs[now], state @ self.inner
            gates = sigmoid(seen[:, :2 * size] + held[:, :2 * size])
            reset, stay = gates[:, :size], gates[:, size:]
            new = np.tanh(seen[:, 2 * size:] + reset * held[:, 2 * size:])
            if keep is not None:
                keep.append((state, reset, stay, new, held[:, 2 * size:]))
            state = new + stay * (state - new)
            out[t] = state
        return out

    def learn(self, steps: np.ndarray, kept: list, slope: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``inputs`` and ``inner`` from those of all states."""
        back = np.zeros_like(slope[0])
        seen, inner = np.empty((*steps.shape, 3 * back.shape[1]), slope.dtype), np.zeros_like(self.inner)
        for t in range(len(steps) - 1, -1, -1):
            state, reset, stay, new, held = kept[t]
            back = back + slope[t]
            d_new = back * (1 - stay) * (1 - new * new)
            d_stay = back * (state - new) * stay * (1 - stay)
            d_reset = d_new * held * reset * (1 - reset)
            seen[t] = np.concatenate([d_reset, d_stay, d_new], axis=1)
            gates = np.concatenate([d_reset, d_stay, d_new * reset], axis=1)
            inner += state.T @ gates
            back = back * stay + gates @ self.inner.T
        which = np.zeros((steps.size, len(self.inputs)), slope.dtype)
        which[np.arange(steps.size), steps.ravel()] = 1
        return [which.T @ seen.reshape(steps.size, -1), inner]


class Network:
    """``weights``: inputs and inner weights of both readers, then the labelling layer and its offsets."""

    def __init__(self, languages: list[str], weights: list[np.ndarray]):
        self.languages, self.weights = languages, weights

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = HIDDEN, seed: int = 0, dtype=np.float32) -> Network:
        rng = np.random.default_rng(seed)
        shapes = [(256, 3 * hidden), (hidden, 3 * hidden)] * 2 + [(2 * hidden, len(languages)), (len(languages),)]
        return cls(languages, [(rng.standard_normal(s) * (0.3 if len(s) > 1 else 0)).astype(dtype) for s in shapes])

    def label(self, pieces: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (time, lanes, languages) of every byte, and the states behind them."""
        steps = np.ascontiguousarray(pieces.T)
        a, b, c, d, layer, offset = self.weights
        ahead, behind = keep or (None, None)
        states = np.concatenate([Reader(a, b).read(steps, ahead), Reader(c, d).read(steps[::-1], behind)[::-1]], axis=2)
        logits = states @ layer + offset
        out = np.exp(logits - logits.max(axis=2, keepdims=True))
        return out / out.sum(axis=2, keepdims=True), states

    def gradients(self, pieces: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over the bytes that are not filling, and its gradients."""
        keep: tuple[list, list] = [], []
        p, states = self.label(pieces, keep)
        steps, size = np.ascontiguousarray(pieces.T), len(self.weights[1])
        real = (steps > 0) / max(1, (steps > 0).sum())
        lanes = np.arange(len(labels))
        loss = -float((np.log(p[:, lanes, labels] + 1e-12) * real).sum())
        slope = p.copy()
        slope[:, lanes, labels] -= 1
        slope = (slope * real[:, :, None]).astype(p.dtype)
        back = slope @ self.weights[4].T
        a, b, c, d = self.weights[:4]
        return loss, [*Reader(a, b).learn(steps, keep[0], back[:, :, :size]),
                      *Reader(c, d).learn(steps[::-1], keep[1], back[::-1, :, size:]),
                      np.tensordot(states, slope, ((0, 1), (0, 1))), slope.sum(axis=(0, 1))]

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probabilities over all bytes of each text."""
        parts = [cut(t) for t in texts]
        pieces = np.concatenate(parts)
        sums = np.concatenate([(p * (x.T > 0)[:, :, None]).sum(axis=0) for x in np.array_split(
            pieces, -(-len(pieces) // LANES)) for p in [self.label(x)[0]]])
        ends = np.cumsum([len(p) for p in parts])
        total = np.add.reduceat(sums, np.concatenate(([0], ends[:-1])), axis=0)
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)


def fit(pieces: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 350, lanes: int = 256,
        rate: float = 0.02) -> Network:
    """Adam on random lots of ``lanes`` pieces."""
    net, rng = Network.fresh(languages), np.random.default_rng(1)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for t in range(1, steps + 1):
        lot = rng.integers(0, len(pieces), lanes)
        _, slopes = net.gradients(pieces[lot], labels[lot])
        pace = rate * (1 - t / (steps + 1)) * np.sqrt(1 - 0.99 ** t) / (1 - 0.9 ** t)
        for w, g, (m, v) in zip(net.weights, slopes, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * m / (np.sqrt(v) + 1e-7)
    return net


def to_bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass").replace(b"\0", b" ")


def train(docs: DataFrame, sample_rows: int = 4_000, pieces_each: int = 8) -> Network | None:
    """Learn ``lang`` from at most ``sample_rows`` documents that are not held out.

    From each, ``pieces_each`` evenly spaced pieces come to the driver. Returns
    None where no document has both a language and a letter.
    """
    picked = (docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("lang").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text")

    def start():
        def work(labels, texts):
            rows = [(label, bytes(p)) for label, t in zip(labels, texts) if has_letter(t)
                    for all_ in [cut(to_bytes(t))] for p in all_[::-(-len(all_) // pieces_each)]]
            return [list(c) for c in zip(*rows)] or [[], []]
        return work
    rows = map_rows(texts, start, "label string, piece binary").toPandas().sort_values(["label", "piece"])
    if rows.empty:
        return None
    languages = sorted(rows["label"].unique())
    return fit(np.stack([np.frombuffer(p, np.uint8) for p in rows["piece"]]),
               np.searchsorted(languages, rows["label"]), languages)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def detect(docs: DataFrame, network: Network | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def work(ids, texts):
        net = shared.value
        names, scores = ["und"] * len(ids), [0.0] * len(ids)
        known = [i for i, t in enumerate(texts) if net and has_letter(t)]
        if known:
            found = net.documents([to_bytes(texts[i]) for i in known])
            for i, p in zip(known, found):
                names[i], scores[i] = net.languages[int(p.argmax())], min(1.0, float(p.max()))
        return ids, names, scores
    return map_rows(docs.select("doc_id", "text"), lambda: work, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return detect(docs, train(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
