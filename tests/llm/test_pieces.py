"""Piece ids and decoded texts against the sentencepiece library."""

import hashlib
import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.pieces import Pieces, document_pieces, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def pieces():
    with open(PATH, "rb") as f:
        return Pieces(f.read())


def agree(pieces, library, text):
    ids = pieces.encode(text)
    assert ids == library.encode(text), text
    assert pieces.decode(ids) == library.decode(ids), text


def test_odd_texts(pieces, library):
    for text in ["", " ", "▁", "a▁ b", "\0a\0", "\r\n\t", "</s><s><unk><0x41>", "\U0001f600\U0001f9ff é",
                 "x" * 5000, "aab" * 3000, "漢字" * 500, "﻿�￾", *(" " * n for n in range(70)),
                 *("a" + " " * n + "\n" for n in range(70)), *("=" * n + "-" * n for n in range(40))]:
        agree(pieces, library, text)


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("aeiosthn .,-=\n0", max_size=80), st.text("abA ", max_size=60)))
def test_any_text(pieces, library, text):
    agree(pieces, library, text)


def test_words_of_the_vocabulary_in_any_order(pieces, library):
    rng, words = random.Random(12), list(pieces.rank)
    for _ in range(4000):
        agree(pieces, library, "".join(rng.choices(words, k=rng.randrange(1, 8))))


def test_any_ids_are_decoded(pieces, library):
    rng = random.Random(13)
    for _ in range(4000):
        ids = [rng.randrange(len(pieces.texts)) if rng.random() < 0.5 else rng.randrange(262) for _ in range(6)]
        assert pieces.decode(ids) == library.decode(ids), ids


def test_other_kinds_of_vocabulary_are_refused():
    with open(PATH, "rb") as f:
        proto = sentencepiece.sentencepiece_model_pb2.ModelProto.FromString(f.read())
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError):
        Pieces(proto.SerializeToString())


def test_rows(spark, small, library):
    docs = spark.createDataFrame([(1, "Hello  world", 0), (1, "Hello  world", 0), (None, None, 1), (2, "", 2)],
                                 "doc_id long, text string, ids int")
    end = [library.eos_id()]
    hello = library.encode("Hello  world") + end
    got = sorted(map(tuple, encode_texts(docs, PATH).collect()), key=str)
    assert got == sorted([(1, hello, "Hello  world")] * 2 + [(None, end, ""), (2, end, "")], key=str)
    assert encode_texts(docs.limit(0), PATH).count() == 0

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for r in spark.read.parquet(f"{small}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_eos=True)
        expected.add((r.doc_id, len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))))
    assert set(map(tuple, document_pieces(spark, small).collect())) == expected
