"""Retrieval against scoring every item, and leaks in small documents."""

import random

import numpy as np

from ledgerlens.llm.decontamination import build_index, contaminated, wand

rng = random.Random(8)
VOCABULARY = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 6))) for _ in range(300)]


def text(n):
    words = rng.choices(VOCABULARY[:20], k=n // 3) + rng.choices(VOCABULARY, k=n - n // 3)
    rng.shuffle(words)
    return " ".join(words)


def test_wand_finds_what_scoring_everything_finds():
    index = build_index([(i, text(rng.randrange(3, 150))) for i in range(200)])
    for _ in range(150):
        query = sorted({index.numbers[w] for w in text(60).split() if w in index.numbers})
        scores = np.zeros(len(index.item_of))
        for w in query:
            for e, x in zip(*index.postings[w]):
                scores[e] += x
        for threshold in (0.15, 0.3, 0.5):
            assert wand(index, query, threshold) == np.flatnonzero(scores >= threshold).tolist()


def test_leaks(spark):
    items = [(i, f"{text(20)}. {text(12)}.") for i in range(40)] + [
        (100, text(300)), (101, "only five words stand here"), (102, None), (103, ""), (104, "?"), (105, "yes")]
    words = items[40][1]
    docs = [(1, f"{text(400)} {items[3][1]} {text(90)}"), (2, text(500)), (3, items[7][1].upper().replace(" ", "\n")),
            (4, f"{text(50)} {items[5][1].split('.')[0]}. {text(50)}"), (5, f"{text(77)} {words} {text(5)}"),
            (6, None), (7, ""), (8, "so only five words stand here, fine"), (3, items[7][1]), (None, items[9][1]),
            (9, text(60000) + " " + items[11][1])]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    want = sorted([(1, 3), (3, 7), (3, 7), (5, 100), (8, 101), (9, 11), (None, 9)], key=str)
    for at_once in (50000, 10):
        got = contaminated(docs, items, items_at_once=at_once).collect()
        assert sorted(((r.doc_id, r.item_id) for r in got), key=str) == want
    assert contaminated(docs, items.limit(0)).count() == 0 == contaminated(docs.limit(0), items).count()
