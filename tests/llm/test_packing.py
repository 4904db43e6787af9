"""Packing documents into sequences: exact round trips and full sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from clientela.llm import packing
from clientela.llm.tokens import Encoder

SIZE = 64


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole(path: str):
    """Encodes texts by the tokenizer itself."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    return whole(tokenizer_file)


def test_encoder_equals_the_tokenizer(tokenizer_file, plain):
    encode = Encoder(open(tokenizer_file, encoding="utf-8").read())
    chosen = random.Random(3)
    odd = ["", " ", "  ", "a  b", "a \n b", "x\n\n  y ", "it's 's  's", " a  b", "a\x1c \x1fb", "<|endoftext|> <|endoftext|>", "日本 語 1٣ ½"]
    odd += ["".join(chosen.choice("ab1' \n\t .é\x1c") for _ in range(40)) for _ in range(3000)]
    for text in odd:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain(text), text
    # Another kind of tokenizer, which drops white space.
    other = os.path.join(os.path.dirname(tokenizer_file), "word_bpe_49k.json")
    assert np.frombuffer(Encoder(open(other, encoding="utf-8").read())("A  word, another"), "<u4").tolist() == whole(other)("A  word, another")


def rows(chosen: random.Random) -> list[tuple[int | None, str | None]]:
    """Texts made up for the test, among them a length that a third of all rows have."""
    texts = ["word " * chosen.randrange(90) for _ in range(300)] + ["one two three"] * 150
    return [*enumerate(texts), (7, texts[7]), (None, "no id"), (None, None), (900, None), (901, ""), (902, "long " * 5000)]


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark, tokenizer_file, plain):
    given = rows(random.Random(4))
    docs = spark.createDataFrame([(i, t, 1, "x", 5) for i, t in given], "doc_id long, text string, start long, ids string, rest long").repartition(5)
    pieces = packing.pack_documents(docs, tokenizer_file, SIZE, end_id=9).collect()
    expected = sorted(((i is None, i or 0), [*plain(t), 9]) for i, t in given)
    whole = []
    for piece in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.start)):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        whole.append(((piece.doc_id is None, piece.doc_id or 0), piece.start, piece.doc_tokens, ids))
    single = {key for key, _ in expected if sum(key == k for k, _ in expected) == 1}
    for key, ids in expected:
        if key in single:
            own = [w for w in whole if w[0] == key]
            assert sum((w[3] for w in own), []) == ids and {w[2] for w in own} == {len(ids)}
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in expected)
    sequences: dict[int, list[tuple[int, int]]] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    fills = []
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        fills.append(end)
    assert max(fills) == SIZE and all(fill & (fill - 1) == 0 for fill in fills)
    assert sum(fill < SIZE for fill in fills) < 7 and sorted(sequences) == list(range(len(sequences)))


def test_packing_an_empty_table(spark, tokenizer_file):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


@pytest.mark.parametrize("hot", [None, 700, 512, 1])
def test_patterns_fill_sequences_and_use_no_document_twice(hot):
    drawn = np.random.default_rng(5).integers(1, 1024, 20_000)
    if hot:
        drawn[:7000] = hot
    lengths, counts = np.unique(drawn, return_counts=True)
    patterns = packing.whole_patterns(lengths, counts, 1024)
    used = sum(pattern * times for pattern, times in patterns)
    assert all(pattern @ lengths == 1024 and times > 0 for pattern, times in patterns) and (used <= counts).all()
    if hot != 700:
        # All but a few documents fit into patterns; two thirds of 700 would need partners that are not there.
        assert used @ lengths > 0.9 * (counts @ lengths)
