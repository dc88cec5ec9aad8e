"""Cross-entropy difference: how much a text reads like a target domain.

Two models give every word a probability after the word before it. The
background model counts words and pairs of neighbouring words over all
documents, the target model over the target documents; both share the
vocabulary of all documents, and spell words that are new to it letter by letter.
A document's score is its mean loss under the background model less that under
the target model, so higher scores are closer to the target.

The counts grow with the corpus, so no task holds them all. Documents are dealt
into batches. Each batch sends every different phrase once, however many of its
documents have it, to the task that adds up that phrase, and gets back what the
other batches counted.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.charmodel import grams

# Scripts written without spaces between words (Thai to Khmer, kana, Chinese): each character is a word.
UNSPACED = r"฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
WORDS = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
# The least chance of a spelling, as a logarithm; longer new words are all alike.
LEAST = -70.0
FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Words hashed at once, which bounds the memory that it takes.
LOT = 1 << 16


@dataclass
class Phrases:
    """The words of some documents and what they are counted by.

    ``keys`` are hashes of the phrases: each word, the start of a text, any
    word at all, each pair of neighbours, and what the words are spelled with.
    ``word``, ``before`` and ``pair`` have a place in ``keys`` for each word of
    the documents, and ``doc`` the word's document. For each letter of each
    different word, ``speller`` has the word and ``letters`` the places of the
    letter with the three before it, of these three, and of the letter alone.
    """

    keys: np.ndarray
    doc: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    any_word: int
    speller: np.ndarray
    letters: np.ndarray

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase occurs, or the sum of its words' ``weights``."""
        first = self.before == self.any_word - 1
        out = sum(np.bincount(at, w, len(self.keys)) for at, w in (
            (self.word, weights), (self.pair, weights),
            (self.before[first], None if weights is None else weights[first]))).astype(np.float64)
        uses = out[self.speller]
        out += np.bincount(self.letters.ravel(), np.tile(uses, 3), len(self.keys))
        out[self.any_word], out[-1] = len(self.doc) if weights is None else weights.sum(), uses.sum()
        return out.astype(np.int64)

    def spelled(self, n: np.ndarray) -> np.ndarray:
        """The chance of each different word by its letters, from the counts of all phrases."""
        run, context, letter = n[self.letters]
        alone = (letter + 1) / (n[-1] + 32)
        chance = np.log((run + 4 * alone) / (context + 4))
        return np.exp(np.maximum(np.bincount(self.speller, chance, self.any_word - 1), LEAST))

    def own(self, of: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often the document of each word has the phrase ``at`` among ``of``; once if not at all, as its start."""
        codes, count = np.unique(self.doc * len(self.keys) + of, return_counts=True)
        wanted = self.doc * len(self.keys) + at
        place = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        return np.where(codes[place] == wanted, count[place], 1) if len(codes) else count


@cache
def kinds() -> np.ndarray:
    """What each code point is: 1 a part of a word, 2 a word of its own, 0 neither."""
    points, out = "".join(map(chr, range(sys.maxunicode + 1))), np.zeros(sys.maxunicode + 1, np.uint8)
    for found in re.finditer(f"[{UNSPACED}]+", points):
        out[slice(*found.span())] = 2
    for found in WORDS.finditer(points.translate(dict.fromkeys(np.flatnonzero(out).tolist(), " "))):
        out[slice(*found.span())] = 1
    return out


def split(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each match of ``WORDS`` in ``text`` starts and ends, and its hash."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.zeros(len(points) + 2, np.uint8)
    kind[1:-1] = kinds()[points]
    cut = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
    start, end = np.flatnonzero(cut & (kind[1:] > 0)), np.flatnonzero(cut & (kind[:-1] > 0))
    marks = np.zeros(len(start), np.uint64)
    for at in range(0, len(start), LOT):
        first, last = start[at:at + LOT], end[at:at + LOT][-1]
        # A word's hash is the sum of those of its code points, each taken with its place in the word.
        place = np.arange(first[0], last) - np.repeat(first, np.diff(first, append=last))
        mixed = (points[first[0]:last] + (place.astype(np.uint64) << np.uint64(21)) + np.uint64(1)) * FACTOR
        mixed = (mixed ^ mixed >> np.uint64(32)) * FACTOR
        mixed = (mixed ^ mixed >> np.uint64(29)) * FACTOR
        mixed[kind[first[0] + 1:last + 1] == 0] = 0
        marks[at:at + LOT] = np.add.reduceat(mixed, first - first[0])
    return start, end, marks


def phrases(texts: list[str]) -> Phrases:
    texts = [t.lower() for t in texts]
    text = "\n".join(texts)
    starts, ends, marks = split(text)
    marks, seen, word = np.unique(marks, return_index=True, return_inverse=True)
    marks = np.append(marks, np.array([1, 2], np.uint64))
    sizes = np.diff(np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])))
    start, before = len(seen), np.roll(word, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = start
    pairs, pair = np.unique(before * (start + 1) + word, return_inverse=True)
    first, second = marks[pairs // (start + 1)], marks[pairs % (start + 1)]
    mixed = (first * FACTOR ^ second) * FACTOR
    speller, run = spellings([text[a:b] for a, b in zip(starts[seen].tolist(), ends[seen].tolist())])
    codes = np.stack([run, (run >> 5) + (1 << 20), (run & 31) + (1 << 21)])
    used = np.zeros((1 << 21) + 32, bool)
    used[codes] = True
    letters, codes = (np.cumsum(used) - 1)[codes], np.flatnonzero(used)
    spelling = np.append(codes, 1 << 32).astype(np.uint64) * FACTOR
    keys = np.concatenate([marks, mixed ^ mixed >> np.uint64(31), spelling ^ spelling >> np.uint64(29)])
    return Phrases(keys, np.repeat(np.arange(len(texts)), sizes),
                   word, before, pair + start + 2, start + 1,
                   speller, letters + len(marks) + len(pairs))


def spellings(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of each word, and its end: the word's number, and the run of the letter and the three before it."""
    data = "\n\n\n".join(words).encode("utf-8", "replace") + b"\n" * bool(words)
    blanks = np.frombuffer(data, np.uint8) == 10
    word, place = np.divmod(np.cumsum(blanks) - blanks, 3)
    # Of the three blanks between two words the first ends a word, and the others belong to none.
    inside = place == 0
    return word[inside], grams(data)[:len(data)][inside].astype(np.int64)


def pack(numbers: np.ndarray) -> bytes:
    """The low 48 bits of each number, bytes of equal weight side by side, which compresses small numbers well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(6, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :6] = planes.T
    return out.view("<u8").ravel().astype(np.int64)


def parts_of(keys: np.ndarray, parts: int) -> tuple[np.ndarray, dict[int, slice]]:
    """The order of ``keys`` by size, and the slice of it that each of ``parts`` ranges of hashes has, if any."""
    order = np.argsort(keys)
    part = (keys[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    found, first = np.unique(part, return_index=True)
    return order, {int(p): slice(a, b) for p, a, b in zip(found, first, [*first[1:], len(keys)])}


def read_batch(rows: pa.Table) -> tuple[pa.Table, Phrases, np.ndarray]:
    """The documents of a batch, their phrases, and which documents belong to the target."""
    marks = rows.column("target").to_numpy(zero_copy_only=False).astype(bool)
    aimed, docs = set(rows.column("doc_id").filter(marks).to_pylist()), rows.filter(~marks)
    return docs, phrases(docs.column("text").to_pylist()), np.array(
        [i in aimed for i in docs.column("doc_id").to_pylist()], bool)


def losses(found: Phrases, aimed: np.ndarray, n: np.ndarray, n_aimed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Losses of every word under the target and the background model, from the counts of all phrases.

    A document's own phrases are left out of the counts that judge it, or rare
    ones would tell only whether it is a target document itself. Words that no
    other document has share the chance of one use, each by its spelling.
    """
    inside = aimed[found.doc]
    size = np.bincount(found.doc, minlength=len(aimed))[found.doc]

    def left(at: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return n[at] - own, n_aimed[at] - own * inside
    (word, word_aimed), (pair, pair_aimed), (before, before_aimed) = (left(at, found.own(of, at)) for of, at in (
        (found.word, found.word), (found.pair, found.pair), (found.word, found.before)))
    total, total_aimed = n[found.any_word] - size, n_aimed[found.any_word] - size * inside
    # Half of each guess is by the pair and half by the word alone, the same way in both models.
    known_near, known_far = (
        np.where(word > 0, word, found.spelled(c)[found.word]) / (total + 1) for c in (n_aimed, n))
    far = (pair / np.maximum(before, 1) + known_far) / 2
    alone = (word_aimed / np.maximum(total_aimed, 1) + known_near) / 2
    near = (pair_aimed / np.maximum(before_aimed, 1) + alone) / 2
    return -np.log(near), -np.log(far)


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, batch_chars: int = 1 << 22) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, difference) of every row of ``docs``.

    ``targets`` has the doc_ids of the target documents. ``n_tokens`` is the
    number of words, a loss the mean over them in nats; both losses are 0 for
    null texts and texts without words. Repeated rows count as documents of
    their own, rows without a doc_id as documents outside the target, and other
    columns are ignored. ``batch_chars`` sets how much text a task holds at
    once and changes no result.
    """
    kind = dict(docs.dtypes)["doc_id"]
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // batch_chars) or 1
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("target")).unionByName(
        targets.filter("doc_id is not null").select(F.col("doc_id").cast(kind), F.lit("").alias("text"), F.lit(True).alias("target")))
    batches = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int")).groupBy("batch")

    def send(rows: pa.Table) -> pa.Table:
        _, found, aimed = read_batch(rows)
        order, slices = parts_of(found.keys, parts)
        counts = found.keys, found.count(), found.count(aimed[found.doc].astype(np.float64))
        columns = [[pack(c[order[at]]) for at in slices.values()] for c in counts]
        return pa.table({"part": pa.array(slices, pa.int32()),
                         "batch": pa.array([rows.column("batch")[0].as_py()] * len(slices), pa.int32()),
                         **{name: pa.array(c, pa.binary()) for name, c in zip(("keys", "n", "aimed"), columns)}})

    def add_up(rows: pa.Table) -> pa.Table:
        keys = [unpack(k) for k in rows.column("keys").to_pylist()]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        out = {"part": rows.column("part"), "batch": rows.column("batch")}
        for name in ("n", "aimed"):
            counts = np.concatenate([unpack(c) for c in rows.column(name).to_pylist()])
            others = np.bincount(at, counts).astype(np.int64)[at] - counts
            out[name] = pa.array([pack(part) for part in np.split(others, ends)], pa.binary())
        return pa.table(out)

    def score(rows: pa.Table, others: pa.Table) -> pa.Table:
        docs, found, aimed = read_batch(rows)
        order, slices = parts_of(found.keys, parts)
        totals = found.count(), found.count(aimed[found.doc].astype(np.float64))
        for row in others.to_pylist():
            at = order[slices[row["part"]]]
            for total, name in zip(totals, ("n", "aimed")):
                total[at] += unpack(row[name])
        size = np.bincount(found.doc, minlength=len(aimed))
        near, far = (np.bincount(found.doc, x, len(aimed)) / np.maximum(size, 1) for x in losses(found, aimed, *totals))
        return pa.table({"doc_id": docs.column("doc_id"), "n_tokens": size, "target_loss": near, "background_loss": far,
                         "difference": far - near})

    others = (batches.applyInArrow(send, "part int, batch int, keys binary, n binary, aimed binary")
              .groupBy("part").applyInArrow(add_up, "part int, batch int, n binary, aimed binary"))
    return batches.cogroup(others.groupBy("batch")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, target_loss double, background_loss double, difference double")


def likeness_to_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's difference toward the documents labelled as good."""
    good = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1").select("doc_id")
    return cross_entropy_difference(spark.read.parquet(f"{folder}/documents.parquet"), good)
