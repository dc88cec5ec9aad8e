"""Encoding and decoding text with a SentencePiece vocabulary of merged pieces.

The vocabulary joins the pair of neighbouring pieces with the best rank, again
and again. Under these rules every beginning of a text has one encoding, and
the encoding of a longer beginning differs from it only at the end. So it is
enough to know each beginning's last piece: an automaton lists the pieces that
end at a position, and the last one is the piece that can stand beside the last
piece of what comes before it. The pieces of the whole text are then read from
its end back to its start.
"""

from __future__ import annotations

import codecs
import math
import os
import re
from collections.abc import Callable
from itertools import groupby

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerlens.llm.batches import map_rows

BLANK = "▁"  # how a vocabulary writes a space
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
# Encoded words and compared pairs that a task remembers, and the longest word worth remembering.
REMEMBERED = 1 << 19
SHORT = 48
# Where text can be cut so that its parts are encoded one by one: after words and signs, after words, nowhere.
# A vocabulary takes the first way that cuts none of its pieces.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
CUTS = [re.compile(f" *[{LATIN}]+| *[^ {LATIN}]+| +"), re.compile(" *[^ ]+| +"), re.compile("(?s:.+)")]


def each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    """One replacement character for every byte that is no UTF-8."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("ledgerlens.each_byte", each_byte)


class Pieces:
    """A vocabulary of merged pieces: ``encode`` and ``decode`` agree with the sentencepiece library."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = {p.type for p in proto.pieces}
        if (trainer.model_type != trainer.BPE or not trainer.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or trainer.treat_whitespace_as_suffix or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only merged pieces with byte fallback over unchanged text are supported")
        self.starts_blank = rules.add_dummy_prefix
        self.texts = [p.piece.replace(BLANK, " ") for p in proto.pieces]
        self.rank = {self.texts[i]: -p.score for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.end_id = trainer.eos_id
        self.controls = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        self.byte_ids = [i for i, p in enumerate(proto.pieces) if p.type == BYTE]
        self.surfaces = [text.encode() for text in self.texts]
        for value, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([value])
        self.surfaces[trainer.unk_id] = trainer.unk_surface.encode()
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(proto.pieces):
            if p.type == NORMAL:
                self.automaton.add_word(self.texts[i], (i, len(self.texts[i])))
        self.automaton.make_automaton()
        self.cut = next(cut for cut in CUTS if all(map(cut.fullmatch, self.rank)))
        self.edges: dict[int, tuple[list, list]] = {}
        self.fitting: dict[tuple[int, int], bool] = {}
        self.known: dict[str, list[int]] = {}

    def edges_of(self, piece: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """What stands at the piece's left and right edge while it is merged from single characters.

        Each edge lists (text, rank of the merge that takes it in), shortest first.
        """
        if piece not in self.edges:
            parts, left, right = list(self.texts[piece]), [], []
            while len(parts) > 1:
                rank, at = min((self.rank.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.edges[piece] = [*left, (parts[0], math.inf)], [*right, (parts[0], math.inf)]
        return self.edges[piece]

    def fits(self, a: int, b: int) -> bool:
        """Whether piece ``b`` can follow piece ``a``: no merge across their border comes before those within.

        Of merges with equal ranks the one further left comes first.
        """
        if len(self.fitting) > REMEMBERED:
            self.fitting.clear()
        ends, starts = self.edges_of(a)[1], self.edges_of(b)[0]
        i = j = 0
        while True:
            (x, taken_x), (y, taken_y) = ends[i], starts[j]
            across = self.rank.get(x + y, math.inf)
            apart = not (across < taken_x and across <= taken_y)
            if not apart or taken_x == taken_y == math.inf:
                self.fitting[a, b] = apart
                return apart
            i, j = (i + 1, j) if taken_x <= taken_y else (i, j + 1)

    def encode_part(self, text: str) -> list[int]:
        """The ids of a text without cuts. Characters outside the vocabulary stand for their bytes."""
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        known = self.fitting.get
        for end, found in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                piece, size = found
                before = last[end - size]
                if before is not None:
                    fits = known((before[0], piece))
                    if not (self.fits(before[0], piece) if fits is None else fits):
                        continue
                last[end] = found
        ids, at = [], len(text)
        while at:
            if last[at] is None:
                ids += [self.byte_ids[b] for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                ids.append(last[at][0])
                at -= last[at][1]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        out, known = [], self.known
        for part in self.cut.findall(" " * self.starts_blank + text.replace(BLANK, " ")):
            ids = known.get(part)
            if ids is None:
                ids = self.encode_part(part)
                if len(part) <= SHORT:
                    if len(known) > REMEMBERED:
                        known.clear()
                    known[part] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the blank that encoding puts before it."""
        if ids and ids[-1] in self.controls:
            ids = ids[:-1]
        # Bytes on either side of a control piece do not form one character.
        runs = [ids] if self.controls.isdisjoint(ids) else [
            list(run) for control, run in groupby(ids, self.controls.__contains__) if not control]
        text = "".join(b"".join(map(self.surfaces.__getitem__, run)).decode("utf-8", "ledgerlens.each_byte") for run in runs)
        if self.starts_blank and text[:1] == " " and self.texts[next(i for run in runs for i in run)][0] == " ":
            return text[1:]
        return text


def loader(path: str) -> Callable[[], Pieces]:
    """A function that unpacks the vocabulary of the file ``path`` on a worker. The file is read here, once."""
    with open(path, "rb") as f:
        model = f.read()
    Pieces(model)  # refuse an unfit vocabulary before any task starts
    return lambda: Pieces(model)


def encode_texts(docs: DataFrame, path: str, add_end: bool = True) -> DataFrame:
    """(doc_id, ids, decoded) of every row of ``docs``: its text's piece ids and the text read back from them.

    A null text counts as empty and has no ids but the end id. Repeated rows
    stay, and other columns are ignored. ``doc_id`` may be of any type.
    """
    load = loader(path)

    def start():
        pieces = load()
        end = [pieces.end_id] * add_end

        def work(doc_ids, texts):
            ids = [pieces.encode(t or "") + end for t in texts]
            return doc_ids, ids, [pieces.decode(i) for i in ids]
        return work
    return map_rows(docs.select("doc_id", "text"), start,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    rows = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
