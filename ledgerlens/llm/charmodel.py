"""Character language models over 32 classes of bytes.

Letters a to z keep a class each (A to Z count as small letters); white space,
digits, punctuation, other signs and the two kinds of non-ASCII bytes share
one each. A run of four classes is a number below 2**20, so the counts of all
runs of a corpus fit in one array, whatever the size of the corpus, and hold
the shorter runs as sums.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAMS = 1 << 20


def class_of(byte: int) -> int:
    c = chr(byte).lower()
    if byte >= 128:
        return 30 if byte >= 192 else 31
    if "a" <= c <= "z":
        return ord(c) - 96
    if c <= " ":
        return 0
    return 27 if c.isdigit() else 28 if c in ".,;:!?'\"()-" else 29


CLASSES = bytes(map(class_of, range(256)))


def grams(text: bytes) -> np.ndarray:
    """The number of every run of four classes, the first ones reaching before the text."""
    c = np.frombuffer(b"\0\0\0" + text.translate(CLASSES) + b"\0", np.uint8).astype(np.int32)
    return c[:-3] << 15 | c[1:-2] << 10 | c[2:-1] << 5 | c[3:]


def count_grams(docs: DataFrame, *groups: Column) -> list[np.ndarray]:
    """Counts of all runs over ``text`` of ``docs``: over all rows, then where each of ``groups`` holds.

    Every task adds up its own rows and passes on the counts that are not zero.
    """
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), *[
        F.coalesce(g, F.lit(False)).alias(f"in{i}") for i, g in enumerate(groups)])
    names = ["n", *(f"n{i}" for i in range(len(groups)))]
    schema = pa.schema([("gram", pa.int32()), *((n, pa.int64()) for n in names)])

    between = b"\n" * 3  # no run reaches from one text into the next one's letters

    def run(batches):
        total = np.zeros((len(names), GRAMS), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                texts, *inside = (c.to_pylist() for c in batch.slice(at, 256).columns)
                texts = [t.encode("utf-8", "surrogatepass") for t in texts]
                total[0] += np.bincount(grams(between.join(texts)), minlength=GRAMS)
                for i, on in enumerate(inside, 1):
                    total[i] += np.bincount(grams(between.join(t for t, yes in zip(texts, on) if yes)), minlength=GRAMS)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *map(pa.array, total[:, seen])],
                                         schema=schema)

    sums = (rows.mapInArrow(run, "gram int, " + ", ".join(f"{n} long" for n in names))
            .groupBy("gram").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
    out = np.zeros((len(names), GRAMS), np.int64)
    out[:, sums["gram"].to_numpy()] = [sums[n].to_numpy() for n in names]
    return list(out)


def log_probabilities(counts: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """Natural log of each run's last class given the three before it.

    Runs seen rarely lean on the shorter ones: each order adds ``weight`` times
    the estimate of the next shorter one to its counts.
    """
    estimate = np.full(32, 1 / 32)
    for order in range(4):
        n = counts.reshape(-1, 32 ** (order + 1)).sum(axis=0).reshape(-1, 32)
        below = np.tile(estimate.reshape(-1, 32), (len(n) // max(1, len(estimate.reshape(-1, 32))), 1))
        estimate = (n + weight * below) / (n.sum(axis=1, keepdims=True) + weight)
    return np.log(estimate).astype(np.float32).reshape(-1)
