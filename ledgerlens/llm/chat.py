"""Formatting conversations for training, with a loss flag on every segment.

A template states how each role's turn opens and closes, which roles carry
loss, and which role may follow which. A finite-state machine walks a
conversation by these rules and emits every turn as text segments. Control
strings inside a turn's own text are broken up by a backslash, so only the
template can open or close a turn, and the written text can be read back
exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are written.

    ``opening`` has ``{role}`` where the role's name stands. ``follows`` names
    the roles that may come after each role, with ``""`` for the start.
    ``control`` lists further strings that must not occur inside a text, such
    as the special tokens of the tokenizer in use.
    """

    opening: str = "<|turn|>{role}<|text|>"
    closing: str = "<|end|>"
    loss_roles: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    control: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    @cached_property
    def breaks(self) -> re.Pattern:
        """A backslash, or the first character of a control string, overlapping ones included."""
        strings = {*self.opening.split("{role}"), self.closing, *self.control} - {""}
        return re.compile(r"\\|(?=%s)(?s:.)" % "|".join(map(re.escape, sorted(strings))))

    @cached_property
    def turn(self) -> re.Pattern:
        before, after = map(re.escape, self.opening.split("{role}"))
        return re.compile(f"(?s){before}(.*?){after}(.*?){re.escape(self.closing)}")

    def escape(self, text: str) -> str:
        return self.breaks.sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        """Each backslash after a character that ``escape`` marked goes; a doubled one becomes one."""
        return re.sub(r"(?s)\\\\|\\", lambda m: m[0][1:], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        return [(self.opening.replace("{role}", self.escape(role)), False),
                (self.escape(text), role in self.loss_roles), (self.closing, False)]


def each_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
    for at in range(0, batch.num_rows, 512):
        yield from zip(*(c.to_pylist() for c in batch.slice(at, 512).columns), strict=True)


def format_turns(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: conv_id, place, segments (text, loss) and whether its role may stand there.

    Turns go in order of ``turn``, nulls first, equal ones by role and text.
    Null roles and texts count as empty. No turn is left out: one whose role
    breaks the template's order is written all the same, with ``allowed`` false.
    Rows of one conversation come together and in order. Only one turn is held
    at a time, however long the conversation.
    """
    rows = (conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text"))
    segment = pa.struct([("text", pa.string()), ("loss", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("segments", pa.list_(segment)),
                        ("allowed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, state = object(), 0, ""
        for batch in batches:
            out = []
            for conv_id, role, text in each_batch(batch):
                if conv_id != conv:
                    conv, place, state = conv_id, 0, ""
                out.append({"conv_id": conv_id, "place": place, "allowed": role in template.follows.get(state, ()),
                            "segments": [{"text": t, "loss": on} for t, on in template.segments(role, text)]})
                place, state = place + 1, role
            yield pa.RecordBatch.from_pylist(out, schema)

    return rows.mapInArrow(run, "conv_id long, place long, segments array<struct<text string, loss boolean>>, "
                                "allowed boolean")


def read_back(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """What the rows of ``format_turns`` say when read as text, one row per conversation.

    Columns: conv_id, n_turns, turns_sha256 (of role, newline, text, newline for
    each turn), loss_chars and loss_sha256 (of the text under the loss flags),
    formatted_chars, and ``allowed``, true if every turn's role was in order.
    ``formatted`` must come straight from ``format_turns``: its order is used.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("allowed", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, place, segments, allowed in each_batch(batch):
                if place == 0:
                    done += [now] if now else []
                    now = [conv_id, 0, sha256(), 0, sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                for role, text in template.turn.findall(written):
                    now[1] += 1
                    now[2].update(f"{template.unescape(role)}\n{template.unescape(text)}\n".encode())
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(written)
                now[6] &= allowed
            yield finish(done)
        yield finish([now] if now else [])

    def finish(rows: list[list]) -> pa.RecordBatch:
        values = [[v.hexdigest() if hasattr(v, "hexdigest") else v for v in row] for row in rows]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in values], schema)

    return formatted.select("conv_id", "place", "segments", "allowed").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, allowed boolean")
