"""Token counts, encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece

from repolens.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from repolens.llm.token_counts import TokenCounter, count_tokens

ODD = ["", " ", "\n", "a  b", "▁", " ▁ ▁▁x", "é漢字😀 \0 a", "<s> </s> <unk> <0x41>", "a" * 5000, "=" * 3001, "ab" * 999]
ODD += [" " * k + "word" + " " * k for k in range(20)]


def invented(count: int) -> list[str]:
    rng = random.Random(1)
    letters = "abcthe ▁\n\t  ,.éßñ漢字かな😀𝔘0123<>/=ing"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_file=model)


def test_ids_and_texts_equal_the_library(library, model):
    codec = PieceCodec(model)
    for text in ODD + invented(4000):
        ids = library.encode(text, add_bos=True, add_eos=True)
        packed = codec.encode(text)
        assert packed == np.array(ids, "<u4").tobytes(), text
        assert codec.decode(packed) == library.decode(ids), text


def test_counts_do_not_depend_on_the_chunks(library, model):
    values = ODD + invented(2000) + ["".join(invented(300))]
    expected = [len(library.encode(t)) for t in values]
    for chunk, overlap in ((20, 2), (500, 8)):
        assert TokenCounter(model, chunk, overlap).count(values) == expected


def test_frames_with_nulls_and_clashing_columns(texts, library, model):
    values = [None, "", "the same", "the same", "x " * 70_000]
    counted = {r.doc_id: r.n_tokens for r in count_tokens(texts(values), model).collect()}
    assert counted == {i: len(library.encode(t or "")) for i, t in enumerate(values)}
    encoded = decode_pieces(encode_pieces(texts(values), model), model)
    assert {r.doc_id: r.decoded for r in encoded.collect()} == {i: t or "" for i, t in enumerate(values)}
    assert encoded.columns == ["doc_id", "signature", "score", "token_ids", "decoded"]
    assert count_tokens(texts(["a"]).limit(0), model).count() == 0
