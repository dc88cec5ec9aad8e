"""The additive model on made-up measures and texts."""

import random

import numpy as np

from ledgerlens.llm.quality import fit, score, shallow_tree, train


def test_tree_finds_the_steps():
    slope = np.array([-5.0, -5, 3, 3, 3, -8, -8])
    tree = shallow_tree(slope, np.ones(7))
    assert len(set(tree.round(6))) == 3 and tree[0] > 0 > tree[2] and tree[6] > tree[0]


def test_model_learns_single_effects_and_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 4))
    y = ((x[:, 0] > 0.7) | ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.5))).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) >= 0.5) == y[4000:]).mean() > 0.95
    assert next(iter(model.pairs)) == (1, 2)
    assert ((fit(x[:4000], y[:4000], pairs=0).score(x[4000:]) >= 0.5) == y[4000:]).mean() < 0.8


def test_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("etaoinshr", k=rng.randrange(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(500):
        text = rng.choices(words, k=rng.randrange(20, 90))
        if i % 3 == 0:
            text = [text[0]] * 40 if i % 2 else [w + "###" for w in text]
        rows.append((i, " ".join(text), 0.0))
        labels.append((i, int(i % 3 > 0)))
    odd = [(None, None, 0.0), (900, "", 0.0), (900, "", 0.0), (901, "word " * 90000, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, values double")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    got = score(docs, train(docs, marks)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got[:500]]) > 0.95
    assert score(docs, train(docs, marks.limit(0))).count() == len(got)
