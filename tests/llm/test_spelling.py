"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import spelling
from ledgerlens.llm.spelling import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(texts, min_length, min_count):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("backwards", [False, True])
def test_blocks_of_words(monkeypatch, backwards):
    monkeypatch.setattr(spelling, "QUERIES", 7)
    rng = random.Random(3)
    words = sorted({"".join(rng.choices("abé", k=rng.choice([5, 6]))) for _ in range(300)})
    found = {w: 0 for w in words}
    # One half is shared by all words of a group; the groups of a block lie side by side.
    rows = sorted(w[::-1] for w in words) if backwards else words
    got = spelling.best_neighbours(rows, [rng.randrange(3, 9) for _ in rows], 5, backwards).to_pydict()
    found |= dict(zip(got["word"], got["n_near"]))
    for w in words:
        near = [v for v in words if one_edit(w, v) and not len(w) == len(v) == 6]
        assert found[w] == sum((w[:2] != v[:2] and w[-3:] == v[-3:]) if backwards else w[:2] == v[:2] for v in near)


@pytest.mark.parametrize("min_length", [5, 1, 2])
def test_all_pairs(spark, min_length):
    rng = random.Random(min_length)
    base = ["".join(rng.choices("abÉéz", k=rng.randrange(1, 12))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "abababab"]
    words = []
    for w in base:
        for _ in range(8):
            v, i = w, rng.randrange(len(w))
            v = rng.choice([v, v[:i] + v[i + 1:], v[:i] + "a" + v[i:], v[:i] + "q" + v[i + 1:], v + "b"])
            words += [v] * rng.choice([1, 3, 4, 6, 20])
    rng.shuffle(words)
    texts = [" ".join(words[i::50]) for i in range(50)] + [None, "", "x" * 200_000, "x" * 200_000, "x" * 200_000, "ΑΒΓΔΕ 12345", "Hello-hello_HELLO"]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    got = spelling_variants(docs, min_length=min_length)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert set(map(tuple, got.collect())) == all_pairs(texts, min_length, 3)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
