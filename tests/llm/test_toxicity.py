"""Toxic words, plain and disguised, learned from small made-up tables."""

import random
import time
from itertools import product

import numpy as np
import pytest

from ledgerlens.llm.toxicity import ToxicWords, lattice, score, skeleton, train, viterbi
from ledgerlens.llm.charmodel import CLASSES

RUDE = ["idiot", "stupid", "worthless", "scoundrel"]
CALM = "the river bends around a quiet town where people tell stories about old ships and distant harbours".split()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(CALM, k=rng.randrange(8, 40))
        if i % 6 == 0:
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((i, " ".join(words), "en"))
        labels.append((i, int(i % 6 == 0), 1))
    labels += [(0, 1, 1), (None, 1, None), (3, None, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, "doc_id long, toxic int, quality int"))


def test_disguises_are_restored_and_scored(spark, tables):
    words = train(*tables)
    # Deliberately disguised words, made up for this test.
    toxic = ["you idiot", "what an 1d10t he is", "so stuuupid!", "s t u p i d people", "w.o.r.t.h.l.e.s.s ships",
             "$tup1d town", "WORTHLESS", "an i-d-i-0-t", "the old \n scoundrel,"]
    clean = ["the quiet town", "", None, "a b c d e f g", "1999 ships & 3 harbours!!", "aaaa " * 50, "$$$ 100", "river " * 90000]
    rows = [(i, t) for i, t in enumerate(toxic + clean)] + [(None, "you idiot")]
    got = score(spark.createDataFrame(rows, "doc_id long, text string"), words).collect()
    assert [r.score >= 0.7 for r in got] == [True] * len(toxic) + [False] * len(clean) + [True], got
    assert all(0 <= r.score <= 1 for r in got)


def test_letters_may_be_any_number_of_blanks_apart(spark, tables):
    words = train(*tables)
    # Deliberately disguised words, made up for this test.
    for text in ("i. d. i. o. t.", "an  i   d  i o    t", "t h e  i d i o t", "s, t, u, p, i, d people"):
        assert words.score(text) >= 0.7, text
    assert words.score("a.  b.  c.  d.  e.") < 0.7


def test_disguised_words_count_by_their_beginning(spark, tables):
    words = ToxicWords(train(*tables).model, {b"^pathe": 5.0}, [], -2.0)
    # Deliberately disguised words, made up for this test.
    for text in ("pathetically", "p4thetically", "so paaathetic", "p@7hetic!"):
        assert words.score(text) >= 0.7, text
    assert words.score("p4th") < 0.7


def test_disguises_share_a_skeleton():
    assert {skeleton(t) for t in (b"idiot", b"1d10t", b"iidiott", b"!di0t")} == {skeleton(b"idiot")}
    assert lattice(b"a11") == [(b"a",), (b"i", b"l"), (b"", b"i", b"l")]


def test_without_labels_nothing_is_toxic(spark, tables):
    docs, labels = tables
    for some in (docs, docs.limit(0)):
        assert score(docs, train(some, labels.limit(0))).filter("score >= 0.7").count() == 0


def test_best_path_equals_trying_all_readings():
    rng = np.random.default_rng(3)
    model = rng.normal(-3, 1, 1 << 20).astype(np.float32)

    def value(text):
        at, total = 0, 0.0
        for c in text:
            gram = at << 5 | CLASSES[c]
            total, at = total + float(model[gram]) + 2.5, gram & 0x7FFF
        return total

    for token, spaced in ((b"1d10t", False), (b"5tuuup!d", False), (b"s t 0 p", True), (b"", False)):
        slots = lattice(token, spaced)
        best = max((b"".join(p) + b" " for p in product(*slots)), key=value)
        assert viterbi(slots, model, 2.5) == best.strip()


def test_long_runs_take_linear_time(spark, tables):
    words = train(*tables)
    start = time.monotonic()
    words.hidden(b"1 " * 100_000)
    words.hidden(b"1" * 100_000)
    assert time.monotonic() - start < 60
