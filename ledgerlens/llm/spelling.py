"""Words that differ by one letter, and the spelling that each group of them leads to.

The vocabulary is sorted, so words with a common beginning lie together. The
rows of the edit matrix for that beginning are computed once and serve all
these words; as at most one edit is wanted, three cells of a row are enough. A
beginning that is already more than one edit away ends the comparison with the
whole range of words that share it.

To spread the work, words meet only where they can be close. One edit leaves
either the first or the second half of a word as it is, so the vocabulary is
dealt out once by beginnings and once, spelled backwards, by endings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

WORDS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Different words that a task counts before it passes them on.
COUNTED = 1 << 18
# Letters compared at once, and words that are compared with their neighbours at once.
CHUNK, QUERIES = 1 << 22, 1 << 12


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the words of at least ``min_length`` letters that ``docs`` hold at least ``min_count`` times.

    Words are runs of the letters A-Z and U+00C0 to U+00FF, with A-Z in lower case.
    """
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(LOWER)
                seen.update(WORDS.findall(text.decode("utf-8", "surrogatepass")))
                if len(seen) > COUNTED:
                    yield from passed_on(seen)
                    seen.clear()
        yield from passed_on(seen)

    def passed_on(seen: Counter) -> Iterator[pa.RecordBatch]:
        words = [w for w in seen if len(w) >= min_length]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())],
                                         schema=schema)

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= min_count))


def near_pairs(letters: np.ndarray, length: int, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of rows of ``letters`` that are one edit apart and share their first ``shared`` letters.

    Rows are different words of ``length`` or ``length + 1`` letters, sorted,
    as code points with zeros behind the end. ``a`` has ``length`` letters, and
    pairs of equally long words come in both directions.
    """
    n, long = len(letters), letters[:, length] != 0
    differ = letters[1:] != letters[:-1]
    common = np.concatenate(([-1], np.where(differ.any(axis=1), differ.argmax(axis=1), length + 1)))
    # The ranges of rows that share their first d letters, by first row.
    ranges = [np.flatnonzero(common < d) for d in range(shared, length + 2)]
    short = np.flatnonzero(~long)
    for at in range(0, len(short), QUERIES):
        word = short[at:at + QUERIES]
        place = np.searchsorted(ranges[0], word, "right") - 1
        # Distances between the beginning and one letter less, as many, and one more of the word.
        less, same, more = (np.full(len(word), d, np.int8) for d in (1, 0, 1))
        for d in range(shared, length + 1):
            here, there = ranges[d - shared], ranges[d - shared + 1]
            first = np.searchsorted(there, here)
            many = np.diff(np.append(first, len(there)))[place]
            place = np.repeat(first[place] - np.cumsum(many) + many, many) + np.arange(many.sum())
            word, less, same, more = (np.repeat(x, many) for x in (word, less, same, more))
            letter = letters[there[place], d]
            if d == length:
                # Words of ``length`` letters end here with a zero.
                done = (letter == 0) & (same == 1)
                yield word[done], there[place[done]]
            left = np.minimum(less + (letters[word, d - 1] != letter), same + 1) if d else same + 1
            middle = np.minimum(np.minimum(same + (letters[word, d] != letter), more + 1), left + 1)
            right = (np.minimum(more + (letters[word, d + 1] != letter), middle + 1) if d < length
                     else np.full_like(middle, 2))
            if d == length:
                done = (letter != 0) & (left == 1)
                yield word[done], there[place[done]]
            alive = (np.minimum(np.minimum(left, middle), right) <= 1) & (letter != 0)
            place, word, less, same, more = (x[alive] for x in (place, word, left, middle, right))


def best_neighbours(words: list[str], counts: list[int], length: int, backwards: bool) -> pa.RecordBatch:
    """For each of ``words`` with near words among them: their number, and the most frequent one with its count."""
    shared = length // 2
    n = np.array(counts, np.int64)
    sorted_words = np.array(words, f"U{length + 1}")
    letters = sorted_words.view(np.uint32).reshape(len(words), length + 1)
    plain = [w[::-1] for w in words] if backwards else words
    beginning = np.array([w[:shared] for w in plain])
    order = np.lexsort((np.array(plain), -n))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for a, b in near_pairs(letters, length, length - shared if backwards else shared):
        if backwards:  # words that also share their beginning have met there
            a, b = (x[beginning[a] != beginning[b]] for x in (a, b))
        near += np.bincount(a, minlength=len(words))
        np.minimum.at(best, a, rank[b])
        longer = letters[b, length] != 0
        near += np.bincount(b[longer], minlength=len(words))
        np.minimum.at(best, b[longer], rank[a[longer]])
    found = np.flatnonzero(near)
    form = order[best[found]]
    return pa.RecordBatch.from_arrays(
        [pa.array([plain[i] for i in found], pa.string()), pa.array(near[found]),
         pa.array([plain[i] for i in form], pa.string()), pa.array(n[form])], names=["word", "n_near", "form", "form_n"])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): parts to be combined by word of the near words of ``counts`` (word, n)."""
    def meet(backwards: bool) -> DataFrame:
        # A word meets those as long as itself or longer by one, and again those shorter by one.
        spelled = F.reverse("word") if backwards else F.col("word")
        size = F.length("word")
        rows = counts.select(spelled.alias("word"), "n", F.explode(F.array(size, size - 1)).alias("length"))
        half = F.floor(F.col("length") / 2)
        key = F.substring("word", F.lit(1), (F.col("length") - half if backwards else half).cast("int"))
        return (rows.withColumn("key", key).repartition("length", "key").sortWithinPartitions("length", "word"))

    def scan(backwards: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, ns, last = [], [], None
            for batch in batches:
                for word, n, length, key in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if last and (length, key) != last and (length != last[0] or len(words) * length > CHUNK):
                        yield best_neighbours(words, ns, last[0], backwards)
                        words, ns = [], []
                    words.append(word)
                    ns.append(n)
                    last = length, key
            if words:
                yield best_neighbours(words, ns, last[0], backwards)
        return run

    schema = "word string, n_near long, form string, form_n long"
    return meet(False).mapInArrow(scan(False), schema).unionByName(meet(True).mapInArrow(scan(True), schema))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the form's form, and so on to the last."""
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reached.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        reached = further.drop("moved")
        if further.filter("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent enough word of the texts of ``docs``.

    Two words are near when one inserted, deleted or replaced letter turns one
    into the other. ``form`` is the most frequent near word (the first in
    code-point order of several) if it occurs at least ``ratio`` (2 or more)
    times as often as the word, else null; ``form_n`` is how often it occurs,
    and ``n_near`` the number of near words. ``root`` is reached by following
    forms to the last; it is the word itself where there is none. Null and
    empty texts have no words, and repeated rows count each time. Columns other
    than ``text`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = word_counts(docs, min_length, min_count).checkpoint()
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus"), "form")))
    rows = (counts.unionByName(near_words(counts), allowMissingColumns=True).groupBy("word")
            .agg(F.max("n").alias("n"), F.coalesce(F.sum("n_near"), F.lit(0)).alias("n_near"), best.alias("best")))
    leads = -F.col("best.minus") >= ratio * F.col("n")
    rows = rows.select("word", "n", "n_near", F.when(leads, F.col("best.form")).alias("form"),
                       F.when(leads, -F.col("best.minus")).alias("form_n")).checkpoint()
    roots = follow(rows.filter("form is not null"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
