"""Source targets against the rule applied round by round, and the mix's totals."""

import random
from collections import defaultdict

import pytest

from ledgerlens.llm.mixing import mix


def plain_targets(sizes, weights, share, most):
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in names)
        for s in names:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("slots", [1 << 20, 500])
def test_mix_meets_targets(spark, slots):
    rng = random.Random(2)
    names = ["b", "a", "é", None, "c", "B", "hot"]
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 7, 40, 300])), rng.choice(names + ["hot"] * 5), 1, -1)
            for i in range(400)]
    rows += [(7, "again and again", "a", 1, -1)] * 3 + [(None, None, "a", 1, -1), (None, " x y\t z", "a", 1, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, block int")
    got = mix(docs, max_slots=slots).collect()
    assert len(got) == len(rows) and got[0].block == -1
    size, taken = defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        size[source] += len((text or "").split(" ")) if "\t" not in (text or "") and text else 2 * bool(text)
    size = {s: sum(r.size for r in got if r.source == s) for s in size}
    target = plain_targets(size, (3, 1, 2), 1.5, 2)
    for r in got:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size and len(r.slots or []) == -(-r.taken // max(1, r.size))
        taken[r.source] += r.taken
    for s in size:
        assert abs(taken[s] - target[s]) <= 1, s
    assert {r.doc_id: r.taken for r in mix(docs.repartition(5), max_slots=slots).collect() if r.doc_id != 7} == {
        r.doc_id: r.taken for r in got if r.doc_id != 7}


def test_small_sources_keep_their_share_when_blocks_are_large(spark):
    rows = [(i, "one two three four", "large") for i in range(3000)]
    rows += [(9000 + i, "five six", f"small {i % 3}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix(docs, weights=(1,), max_slots=20).collect()  # about 900 words a block
    for source in ("small 0", "small 1", "small 2"):
        part = [r for r in got if r.source == source]
        assert sum(r.taken for r in part) == 12 and all(len(r.slots) == 2 and 0 <= min(r.slots) <= max(r.slots) < 20 for r in part)


def test_any_stretch_of_the_schedule_is_balanced(spark):
    rows = [(i, "one two three four", "ab"[i % 2]) for i in range(2000)]
    got = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for first in range(0, 12000, 2000):
        part = [r for r in got for s in r.slots or [] if first <= s < first + 2000]
        share = sum(r.source == "a" for r in part) / len(part)
        assert share == pytest.approx(2 / 3, abs=0.05)


def test_empty_tables(spark):
    for rows in ([], [(1, None, None)]):
        got = mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert [r.taken for r in got] == [0] * len(rows)
