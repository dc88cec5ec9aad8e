"""Document fingerprints from closed syncmers.

A piece of ``k`` bytes is selected when the smallest hash among its inner
pieces of ``s`` bytes lies at its start or its end. The choice depends on
nothing outside the piece, so a passage keeps its selected pieces wherever it
stands and whatever surrounds it. The fingerprint lists the hashes of the
selected pieces in text order; two fingerprints are compared by the selected
pieces that they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm.batches import map_rows

K, S = 64, 16
DIGITS = 6
FACTOR = 0x9E3779B97F4A7C15


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` (a power of two) items, from those of half the size."""
    out, half = data.astype(np.uint64) + np.uint64(1), 1
    while half < size:
        out = (out[:-half] * np.uint64((FACTOR * (2 * half + 1)) % 2**64 | 1)) ^ (out[half:] + (out[half:] >> np.uint64(29)))
        half *= 2
    return (out ^ (out >> np.uint64(32))) * np.uint64(FACTOR)


def anchors(text: str, k: int = K, s: int = S) -> np.ndarray:
    """The hashes (24 bits) of the text's closed syncmers, in text order.

    The text is padded with ``k - 1`` zero bytes on either side, so that even
    the shortest one has several pieces. An empty text has no anchors.
    """
    if not text:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(b"\0" * (k - 1) + text.encode("utf-8", "surrogatepass") + b"\0" * (k - 1), np.uint8)
    inner = window_hashes(data, s)
    width = k - s + 1  # inner pieces of one piece
    least, have = inner, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    chosen = np.flatnonzero((least == inner[:len(least)]) | (least == inner[width - 1:]))
    mark = inner[chosen] ^ (inner[chosen + width - 1] * np.uint64(FACTOR)) ^ (inner[chosen + width // 2] >> np.uint64(7))
    return ((mark * np.uint64(FACTOR)) >> np.uint64(40)).astype(np.uint32)


def to_text(marks: np.ndarray) -> str:
    return marks.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    parts = np.frombuffer(bytes.fromhex(fingerprint), np.uint8).reshape(-1, DIGITS // 2).astype(np.uint32)
    return parts[:, 0] << 16 | parts[:, 1] << 8 | parts[:, 2]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of anchors that two fingerprints have in common in the same order, 0 to 1.

    The common start and end are set aside first. Between them, each anchor's
    occurrences are matched in turn, counted from the start and from the end,
    and the longest run of matches in the same order counts. Equal fingerprints
    have likeness 1.
    """
    if len(a) == len(b) and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, same = a[head:], b[head:], head
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[::-1][:n] != b[::-1][:n])
    tail = int(differ[0]) if len(differ) else n
    a, b, same = a[:len(a) - tail], b[:len(b) - tail], same + tail
    matches = [np.intersect1d(x, y, assume_unique=True, return_indices=True)[1:]
               for x, y in zip(occurrences(a), occurrences(b))]
    at_a, at_b = np.concatenate(matches, axis=1)
    # Later places first for one anchor of ``a``, so that it is matched once.
    same += increasing(at_b[np.lexsort((-at_b, at_a))])
    return 2 * same / (2 * (head + tail) + len(a) + len(b))


def occurrences(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor with its number among its equals, counted from the start and from the end."""
    order = np.argsort(marks, kind="stable")
    _, first, count = np.unique(marks[order], return_index=True, return_counts=True)
    number = np.empty(len(marks), np.int64)
    number[order] = np.arange(len(marks)) - np.repeat(first, count)
    total = np.empty(len(marks), np.int64)
    total[order] = np.repeat(count, count)
    value = marks.astype(np.int64) << 32
    return value | number, value | (total - 1 - number)


def increasing(values: np.ndarray) -> int:
    """Length of the longest increasing subsequence."""
    ends: list[int] = []
    for v in values.tolist():
        at = bisect_left(ends, v)
        ends[at:at + 1] = [v]
    return len(ends)


def compare_texts(rows: DataFrame, keep: list[str], text: str, *others: str) -> DataFrame:
    """``keep`` columns, then fingerprint and likeness to ``text`` of each of ``others``.

    Added columns: ``fingerprint``, and ``<other>_fingerprint`` and
    ``<other>_likeness`` for every other text. Null texts count as empty. Equal
    texts have equal fingerprints, and two empty texts have likeness 1.
    """
    def start():
        def work(*columns):
            kept, texts = columns[:len(keep)], columns[len(keep):]
            marks = [[anchors(t or "") for t in c] for c in texts]
            out = [*kept, [to_text(m) for m in marks[0]]]
            for other in marks[1:]:
                out += [[to_text(m) for m in other], [likeness(a, b) for a, b in zip(marks[0], other)]]
            return out
        return work
    types = dict(rows.dtypes)
    schema = [f"`{c}` {types[c]}" for c in keep] + ["fingerprint string"]
    schema += [f"`{o}_fingerprint` string, `{o}_likeness` double" for o in others]
    return map_rows(rows.select(*keep, text, *others), start, ", ".join(schema))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``."""
    return compare_texts(docs, ["doc_id"], "text")
