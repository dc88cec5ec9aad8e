"""Finding test items in training documents.

Test items are indexed by their words with BM25 weights. Every passage of every
document is a query against that index, and all items above a threshold are
retrieved by block-max WAND: most of the index is skipped because the largest
weights that a passage could collect there are too small. A retrieved item
counts as leaked when the word shingles of both its question and its answer
stand in the document.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import filter_rows, map_rows

PASSAGE = 128  # words; passages overlap by half
PIECE = PASSAGE // 2  # longest part of an item that is indexed as one
BLOCK = 4  # index entries under one upper bound
TOGETHER = 256  # passages whose bounds are summed at once
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits in lower case; other signs part words."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(WORDS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's words up to its last sentence or line, and those of that last one.

    Without a second sentence, or with fewer than five words on either side, the
    words are cut in the middle.
    """
    parts = [w for w in map(words_of, re.split(r"(?<=[.!?:])\s+|\n", text)) if w]
    words = [w for part in parts for w in part]
    at = len(words) - len(parts[-1]) if len(parts) > 1 else 0
    if at < 5 or len(words) - at < 5:
        at = len(words) // 2
    return words[:at], words[at:]


@dataclass
class Index:
    """Weights of words per entry, as shares of the score that the entry gives itself.

    ``postings`` has, per word, the entries in order with their weights, and
    ``bounds`` the largest weight in each block of ``BLOCK`` entries. ``most``
    has each word's largest weight anywhere.
    """

    numbers: dict[bytes, int]
    most: np.ndarray
    postings: list[tuple[list[int], list[float]]]
    bounds: list[dict[int, float]]
    items: list[tuple[int, list[bytes], list[bytes]]]
    item_of: list[int]

    def __post_init__(self):
        """The same bounds laid end to end, so that many passages can be summed at once."""
        self.counts = np.array([len(b) for b in self.bounds] + [0])
        self.starts = np.cumsum(self.counts) - self.counts
        self.blocks = np.array([at for b in self.bounds for at in b], np.int64)
        self.highest = np.array([x for b in self.bounds for x in b.values()], float)

    def reachable(self, passages: np.ndarray, threshold: float) -> np.ndarray:
        """Which rows of ``passages`` (word numbers, -1 for others) could reach ``threshold`` in some block."""
        row = np.arange(len(passages))[:, None]
        pairs = np.unique((row * len(self.counts) + passages)[passages >= 0])
        row, word = np.divmod(pairs, len(self.counts))
        n = self.counts[word]
        at = np.repeat(self.starts[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        width = -(-len(self.item_of) // BLOCK)
        sums = np.bincount(np.repeat(row, n) * width + self.blocks[at], self.highest[at], len(passages) * width)
        return (sums.reshape(len(passages), width) >= threshold).any(axis=1)


def build_index(items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75) -> Index:
    """Index ``items`` (id, text); longer ones enter in several pieces of up to ``PIECE`` words."""
    kept = [(i, *question_and_answer(t)) for i, t in items if words_of(t)]
    entries = [(n, (q + a)[at:at + PIECE]) for n, (_, q, a) in enumerate(kept) for at in range(0, len(q + a), PIECE)]
    df = Counter(w for _, words in entries for w in set(words))
    mean = sum(len(words) for _, words in entries) / max(1, len(entries))
    numbers = {w: i for i, w in enumerate(sorted(df))}
    postings = [([], []) for _ in numbers]
    for e, (_, words) in enumerate(entries):
        length = k1 * (1 - b + b * len(words) / mean)
        weights = {w: np.log1p((len(entries) - df[w] + 0.5) / (df[w] + 0.5)) * n * (k1 + 1) / (n + length)
                   for w, n in Counter(words).items()}
        total = sum(weights.values())
        for w, x in weights.items():
            postings[numbers[w]][0].append(e)
            postings[numbers[w]][1].append(float(x / total))
    bounds = []
    for at, weights in postings:
        most: dict[int, float] = defaultdict(float)
        for e, x in zip(at, weights):
            most[e // BLOCK] = max(most[e // BLOCK], x)
        bounds.append(dict(most))
    return Index(numbers, np.array([max(w) for _, w in postings] + [0.0]), postings, bounds, kept, [n for n, _ in entries])


def wand(index: Index, query: list[int], threshold: float) -> list[int]:
    """All entries whose weights for the words of ``query`` add up to ``threshold`` or more.

    Words are kept in the order of their next entries. The pivot is the first
    entry at which the words' largest weights could reach the threshold; its
    block's bounds are checked before it is scored, and failing that the whole
    block is skipped.
    """
    lists = [(index.postings[w][0], index.postings[w][1], index.bounds[w], float(index.most[w])) for w in query]
    heads, found = [[entries[0], 0, n] for n, (entries, *_) in enumerate(lists)], []

    def advance(head, entry):
        entries = lists[head[2]][0]
        at = bisect_left(entries, entry, head[1])
        head[:2] = (entries[at] if at < len(entries) else 1 << 62), at
    while True:
        heads.sort()
        reach, pivot = 0.0, None
        for entry, _, n in heads:
            if entry == 1 << 62:
                break
            reach += lists[n][3]
            if reach >= threshold:
                pivot = entry
                break
        if pivot is None:
            return found
        block = pivot // BLOCK
        ready = [h for h in heads if h[0] <= pivot]
        if sum(lists[h[2]][2].get(block, 0.0) for h in ready) < threshold:
            following = min([h[0] for h in heads if h[0] > pivot], default=1 << 62)
            skip = min((block + 1) * BLOCK, following)
            for h in ready:
                advance(h, skip)
            continue
        for h in ready:
            advance(h, pivot)
        exact = [h for h in ready if h[0] == pivot]
        if sum(lists[h[2]][1][h[1]] for h in exact) >= threshold:
            found.append(pivot)
        for h in exact:
            advance(h, pivot + 1)


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    size = min(size, len(words))
    return set(zip(*(words[i:] for i in range(size)))) if size else set()


def leaks(index: Index, text: str | None, threshold: float, overlap: float, size: int = 5) -> list[tuple[int, float, float]]:
    """(item id, question overlap, answer overlap) of the items that stand in ``text``."""
    words = words_of(text)
    get = index.numbers.get
    ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
    reach = np.concatenate(([0.0], np.cumsum(index.most[ids])))
    starts = np.arange(0, max(1, len(words) - PIECE), PASSAGE - PIECE)
    open_ = starts[reach[np.minimum(starts + PASSAGE, len(words))] - reach[starts] >= threshold - 1e-9]
    near: set[int] = set()
    ids = np.append(ids, np.full(PASSAGE, -1))
    for at in range(0, len(open_), TOGETHER):
        passages = ids[open_[at:at + TOGETHER, None] + np.arange(PASSAGE)]
        for passage in passages[index.reachable(passages, threshold - 1e-9)]:
            query = np.unique(passage[passage >= 0]).tolist()
            near.update(index.item_of[e] for e in wand(index, query, threshold - 1e-9))
    if not near:
        return []
    seen: dict[int, set] = {}
    out = []
    for n in sorted(near):
        item, *parts = index.items[n]
        shares = []
        for part in parts:
            wanted = shingles(part, size)
            length = min(size, len(part))
            if length and length not in seen:
                seen[length] = shingles(words, length)
            shares.append(len(wanted & seen[length]) / len(wanted) if wanted else 1.0)
        if min(shares) >= overlap:
            out.append((item, *shares))
    return out


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
                 items_at_once: int = 50_000) -> DataFrame:
    """(doc_id, item_id, question_overlap, answer_overlap) for every test item found in a document.

    ``threshold`` is the part of an item's own BM25 score that a passage must
    reach, ``overlap`` the part of five-word shingles that must be found. Items
    are indexed and sent out ``items_at_once`` at a time, each lot being matched
    with all documents, so that no index outgrows a worker. Null and empty items
    match nothing; null and empty texts hold nothing; repeated documents are
    reported each time, repeated items under each id.
    """
    shared = [docs.sparkSession.sparkContext.broadcast(i) for i in indexes(items, items_at_once)]
    found = [in_documents(docs, index, threshold, overlap) for index in shared]
    return reduce(DataFrame.unionByName, found)


def indexes(items: DataFrame, items_at_once: int) -> Iterator[Index]:
    """One index for every lot of about ``items_at_once`` different items; an empty one if there are none."""
    rows = items.filter(F.col("text").rlike(r"[^\s]")).select("item_id", "text").distinct()
    n = max(1, -(-rows.count() // items_at_once))
    lot = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    for number in range(n):
        yield build_index(sorted(((r.item_id, r.text) for r in rows.filter(lot == number).collect()), key=str))


def keep_unleaked(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8,
                  items_at_once: int = 50_000) -> DataFrame:
    """The rows of ``docs`` in which ``contaminated`` finds no item."""
    for index in indexes(items, items_at_once):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        docs = filter_rows(docs, lambda shared=shared: lambda texts: [
            not leaks(shared.value, t, threshold, overlap) for t in texts], "text")
    return docs


def in_documents(docs: DataFrame, shared: Broadcast, threshold: float, overlap: float) -> DataFrame:
    def work(ids, texts):
        found = [(i, *leak) for i, t in zip(ids, texts) for leak in leaks(shared.value, t, threshold, overlap)]
        return [list(c) for c in zip(*found)] or [[], [], [], []]
    return map_rows(docs.select("doc_id", "text"), lambda: work,
                    "doc_id long, item_id long, question_overlap double, answer_overlap double")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the ``benchmark`` table found in the ``documents`` table."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"),
                        spark.read.parquet(f"{folder}/benchmark.parquet"))
