"""The recurrent network's gradients, and languages of small texts."""

import random

import numpy as np

from ledgerlens.llm.language import Network, cut, detect, train


def test_gradients_match_differences():
    net = Network.fresh(["a", "b", "c"], hidden=3, dtype=np.float64)
    pieces = np.concatenate([cut(b"some words to read and then some more of them, until the row is full"), cut(b"xyz")])
    labels = np.array([0, 2, 1])
    _, slopes = net.gradients(pieces, labels)
    rng = np.random.default_rng(3)
    for w, g in zip(net.weights, slopes):
        rows = np.argwhere(np.abs(g) > 1e-9)
        for at in map(tuple, rows[rng.integers(0, len(rows), 5)]):
            old, loss = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = old + step
                loss.append(net.gradients(pieces, labels)[0])
            w[at] = old
            assert np.isclose((loss[0] - loss[1]) / 2e-5, g[at], rtol=1e-3, atol=1e-8)


def test_documents(spark):
    rng = random.Random(6)
    parts = {"en": "the and ing tion ed er th ou".split(), "de": "der sch ung ein ich en ß keit".split(),
             "fr": "le eau tion que é ment oi aux".split()}

    def text(lang, n):
        return " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(n))
    rows = [(i, text(lang, rng.randrange(5, 60)), lang) for i in range(600) for lang in [rng.choice(list(parts))]]
    odd = [(None, None, None), (700, "", "en"), (701, "123 !!", "en"), (702, text("de", 30000), None), (702, "x", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    net = train(docs)
    got = detect(docs, net).collect()
    assert np.mean([r.lang_pred == lang for r, (_, _, lang) in zip(got, rows)]) > 0.97
    assert [r.lang_pred for r in got[600:604]] == ["und", "und", "und", "de"] and got[604].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in got)
    assert train(docs.limit(0)) is None
    assert {r.lang_pred for r in detect(docs, None).collect()} == {"und"}
