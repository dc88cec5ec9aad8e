"""Syncmer fingerprints: selection, round trip and likeness."""

import random

import numpy as np
import pytest

from ledgerlens.llm.syncmers import K, S, anchors, compare_texts, document_fingerprints, from_text, likeness, to_text, window_hashes


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(1, 9))) for _ in range(n))


def test_selected_pieces_have_their_smallest_part_at_an_edge():
    text = sentence(random.Random(1), 80)
    data = np.frombuffer(b"\0" * (K - 1) + text.encode() + b"\0" * (K - 1), np.uint8)
    inner, count = window_hashes(data, S).tolist(), 0
    for at in range(len(data) - K + 1):
        parts = inner[at:at + K - S + 1]
        count += min(parts) in (parts[0], parts[-1])
    assert len(anchors(text)) == count


def test_equal_pieces_hash_equally_anywhere():
    a, b = np.frombuffer(b"xxabcdefghijklmnopyy", np.uint8), np.frombuffer(b"abcdefghijklmnopz", np.uint8)
    assert window_hashes(a, 16)[2] == window_hashes(b, 16)[0]


def test_likeness_follows_shared_text():
    rng = random.Random(3)
    a, b, c = sentence(rng, 900), sentence(rng, 900), sentence(rng, 900)
    near = lambda x, y: likeness(anchors(x), anchors(y))
    assert near(a, a) == 1 and near(a, b) < 0.05
    assert near(a, a[:len(a) // 2] + b[len(b) // 2:]) == pytest.approx(0.5, abs=0.1)
    assert near(a + c, b + c) == pytest.approx(0.5, abs=0.1)
    assert near(a + b + c, a + c) == pytest.approx(0.8, abs=0.1)
    assert near(a, c + a[100:] + b) == pytest.approx(0.5, abs=0.1)  # moved, not in place
    assert near("", "") == 1 and near("", a) == 0
    assert (from_text(to_text(anchors(a))) == anchors(a)).all() and len(from_text("")) == 0


def test_repeated_lines_count_as_common_text():
    rng = random.Random(6)
    line, other = sentence(rng, 60) + "\n", sentence(rng, 60) + "\n"
    near = lambda x, y: likeness(anchors(x), anchors(y))
    assert near("first words " + line * 30 + "last words", "another start " + line * 30 + "another end") > 0.9
    assert near("one " + (line + other) * 20 + "two", "three " + (line + other) * 10 + "four") == pytest.approx(2 / 3, abs=0.1)
    assert near("one " + line * 30 + "two", "three " + other * 30 + "four") < 0.1


def test_tables(spark):
    rows = [(1, "é" * 300, "x"), (1, "é" * 300, "x"), (None, None, None), (3, "", "a"), (4, "word " * 100000, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = document_fingerprints(docs).collect()
    assert [(r.doc_id, bool(r.fingerprint)) for r in got] == [(1, True), (1, True), (None, False), (3, False), (4, True)]
    assert got[0] == got[1]
    pairs = compare_texts(spark.createDataFrame([(1, "abc", None)], "id int, a string, b string"), ["id"], "a", "b")
    assert pairs.first().b_likeness == 0
    assert document_fingerprints(docs.limit(0)).count() == 0
