"""Character counts against a plain count, and scores that follow the target."""

import random
from collections import Counter
from math import log, prod
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.charmodel import CLASSES, count_grams, grams, log_probabilities
from ledgerlens.llm.selection import WORDS, cross_entropy_difference


def test_counts_and_scores(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcd " if i % 3 else "wxyz ", k=rng.randrange(1, 80))), i % 3 == 0) for i in range(300)]
    odd = [(None, None, None), (900, "", False), (900, "", False), (901, "abc " * 60000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, aimed boolean")
    everything, aimed = count_grams(docs.filter("doc_id < 900"), F.col("aimed"))
    for counts, texts in ((everything, [t for _, t, _ in rows]), (aimed, [t for _, t, on in rows if on])):
        plain = Counter(CLASSES[ord(c)] for t in texts for c in t if c != " ")
        last = counts.reshape(-1, 32).sum(axis=0)
        assert {c: last[c] for c in plain} == dict(plain)
    assert np.allclose(np.exp(log_probabilities(everything)).reshape(-1, 32).sum(axis=1), 1, atol=1e-4)
    got = cross_entropy_difference(docs, docs.filter("aimed")).collect()
    assert len(got) == len(rows) + len(odd)
    score = {r.doc_id: r.difference for r in got}
    near = [score[i] for i, t, on in rows if on and len(t) > 20]
    far = [score[i] for i, t, on in rows if not on and len(t) > 20]
    assert min(near) > max(far)
    assert cross_entropy_difference(docs.limit(0), docs.filter("aimed")).count() == 0


def test_words_count_in_every_script(spark):
    # Words of equal length from one alphabet: only which words they are tells the topics apart.
    topics = {"ru": ("море лодк волн рыба", "банк счёт долг цена"), "zh": ("海 船 浪 鱼", "银 账 债 价"), "no": ("1492 1789", "2023 2024")}
    rng, rows = random.Random(5), []
    for sea, money in topics.values():
        for i in range(60):
            words = (sea if i % 2 else money).split()
            rows.append((len(rows), " ".join(rng.choices(words, k=12)), bool(i % 2) and i < 40, bool(i % 2)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, aimed boolean, sea boolean")
    got = {r.doc_id: r.difference for r in cross_entropy_difference(docs, docs.filter("aimed")).collect()}
    assert min(got[i] for i, _, _, sea in rows if sea) > max(got[i] for i, _, _, sea in rows if not sea)


def plain_spelling(words):
    """The chance of a word by its letters, each after the three before it."""
    runs, contexts, letters = Counter(), Counter(), Counter()
    for g in (g for w in words for g in grams(w.encode()).tolist()):
        runs[g] += 1
        contexts[g >> 5] += 1
        letters[g & 31] += 1
    return lambda word: prod((runs[g] + 4 * (letters[g & 31] + 1) / (letters.total() + 32)) / (contexts[g >> 5] + 4)
                             for g in grams(word.encode()).tolist())


def plain_losses(rows, aimed):
    """Mean losses of every document by counting all the others."""
    words = [WORDS.findall((t or "").lower()) for _, t in rows]
    out, spell = [], [plain_spelling([w for own, on in zip(words, aimed) if on or every for w in own]) for every in (False, True)]
    for i, own in enumerate(words):
        counts = []
        for group in ([w for j, w in enumerate(words) if j != i], [w for j, w in enumerate(words) if j != i and aimed[j]]):
            counts.append((Counter(x for w in group for x in [None, *w] if w), Counter(p for w in group for p in zip([None, *w], w)),
                           sum(map(len, group))))
        (n, pairs, total), (n_aimed, pairs_aimed, total_aimed) = counts
        near, far = [], []
        for pair in zip([None, *own], own):
            before, word = pair
            by_target, by_all = (n[word] or chance(word) for chance in spell)
            far.append(-log((pairs[pair] / max(n[before], 1) + by_all / (total + 1)) / 2))
            alone = (n_aimed[word] / max(total_aimed, 1) + by_target / (total + 1)) / 2
            near.append(-log((pairs_aimed[pair] / max(n_aimed[before], 1) + alone) / 2))
        out.append((len(own), fmean(near or [0]), fmean(far or [0])))
    return out


@pytest.mark.parametrize("batch_chars", [1 << 22, 150])
def test_losses_equal_a_plain_count(spark, batch_chars):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["a", "a", "A", "bee", "cé", "海船", "1492", "--"], k=rng.randrange(12)))) for i in range(80)]
    rows += [(None, None), (80, ""), (81, "once only"), (82, "a " * 500), (5, "a bee")]
    targets = [(i,) for i in range(0, 80, 3)] + [(3,), (None,), (999,)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("batch", F.lit("x"))
    got = cross_entropy_difference(docs, spark.createDataFrame(targets, "doc_id long"), batch_chars)
    aimed = [i is not None and (i,) in targets for i, _ in rows]
    expected = plain_losses(rows, aimed)
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    got = sorted(((r.doc_id, r.n_tokens, r.target_loss, r.background_loss) for r in got.collect()), key=key)
    expected = sorted(((i, *e) for (i, _), e in zip(rows, expected)), key=key)
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    assert np.allclose([g[2:] for g in got], [e[2:] for e in expected])
