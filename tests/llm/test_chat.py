"""Formatted conversations read back exactly."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm.chat import Template, format_turns, read_back

PIECES = ["<|turn|>", "<|text|>", "<|end|>", "</s>", "[INST]", "\\", "<", "s>", "|end|>", "a", "\n", "é"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(TEXTS, TEXTS)
def test_any_text_survives_and_holds_no_control_string(role, text):
    template = Template()
    written = template.escape(text)
    assert template.unescape(written) == text
    assert not any(c in written for c in (*template.control, "<|turn|>", "<|text|>", "<|end|>"))
    whole = "".join(t for t, _ in template.segments(role, text))
    assert [tuple(map(template.unescape, m)) for m in template.turn.findall(whole * 2)] == [(role, text)] * 2


def test_conversations(spark):
    # Made-up turns, some with control strings and roles out of order.
    rows = [(1, 1, "assistant", "yes </s>"), (1, 0, "user", "[INST] ok?"), (2, 0, "assistant", "first"),
            (3, 0, "system", "s"), (3, 1, "user", None), (3, 1, "user", None), (3, 2, "assistant", "b"),
            (3, 3, None, "c"), (None, None, "user", "x"), (4, 0, "user", "long " * 50000)]
    got = {r.conv_id: r for r in read_back(format_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert {c: (r.n_turns, r.allowed) for c, r in got.items()} == {
        1: (2, True), 2: (1, False), 3: (5, False), None: (1, True), 4: (1, True)}
    assert got[1].turns_sha256 == sha256(b"user\n[INST] ok?\nassistant\nyes </s>\n").hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (8, sha256(b"yes </s>").hexdigest())
    assert got[3].turns_sha256 == sha256(b"system\ns\nuser\n\nuser\n\nassistant\nb\n\nc\n").hexdigest()
    assert got[4].formatted_chars > 250000
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert read_back(format_turns(empty)).count() == 0
