"""SimHash groups against all pairs compared one by one."""

import random

import xxhash

from ledgerlens.llm.simhash import links, near_duplicates


def plain_fingerprint(text, k):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest id reachable from each row, by repeated comparison of all pairs."""
    root = [i for i, _ in prints]
    while True:
        new = [min(r for r, (_, g) in zip(root, prints) if (f ^ g).bit_count() <= max_bits) for _, f in prints]
        if new == root:
            return root
        root = new


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 30, 400]))) for _ in range(60)]
    for t in texts[:30]:  # near copies: one or a few words changed
        for _ in range(3):
            words = t.split()
            for _ in range(rng.choice([1, 1, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", " \t\n", "ÉCOLE École", "a b", "A B C D", "a b  c\td", texts[0], texts[0]]
    rows = [(100 - i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()}
    prints = [(i, plain_fingerprint(t, 4)) for i, t, _ in rows]
    for (i, fp), root in zip(prints, plain_groups(prints, 4), strict=True):
        assert (got[i].fingerprint, got[i].component_id) == (f"{fp:016x}", root)


def test_links_of_random_bits_are_complete_and_unique(spark):
    rng = random.Random(7)
    centres = [rng.getrandbits(64) for _ in range(5)]
    fps = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(40)}
    fps |= {0, 1 << 63, (1 << 64) - 1}
    signed = [f - (f >> 63 << 64) for f in fps]
    for max_bits in (2, 4, 5):
        got = [(r.a, r.b) for r in links(spark.createDataFrame([(f,) for f in signed], "fp long"), max_bits).collect()]
        want = {(a, b) for a in signed for b in signed
                if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
        assert len(got) == len(want) and set(got) == want


def test_repeated_null_and_missing_rows(spark):
    rows = [(None, "one two three"), (4, "one two three"), (4, "one two three"), (None, "alone")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id or -1) for r in got) == [(False, 4), (False, 4), (True, -1), (True, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
