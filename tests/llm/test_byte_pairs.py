"""Byte-level ids against the tiktoken library, and their decoding. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from downfield.llm import byte_pairs


@pytest.fixture(scope="module")
def tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_pairs.read_ranks(file.read())


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("compared", pat_str=byte_pairs.SPLIT, special_tokens={},
                             mergeable_ranks={token: rank for rank, token in enumerate(tokens)})


def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, tokens, library):
    rng = random.Random(5)
    marks = "aebtnso  \n\t.,'!0123éßжд中文  ᱿́\U0001f600\x00\x1f�"
    texts = [None, "", " ", "<|endoftext|>", "it's  they'll\n\n we'd", "x" * 30_000, "ab" * 20_000, " " * 5_000,
             *("".join(rng.choice(marks) for _ in range(rng.randrange(1, 80))) for _ in range(400))]
    rows = [(i if i else None, text, "clash", 7) for i, text in enumerate(texts)]
    rows.append(rows[4])
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    found = byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row["doc_id"] or 0] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["n_tokens"] == len(row["ids"]) // 4
        assert row["decoded"] == text.encode()


def test_every_token_is_its_own_id(tokens):
    encoder = byte_pairs.Encoder(byte_pairs.piece_model(tokens))
    encoder.encode("")
    letters = [byte_pairs.as_letters(token) for token in tokens]
    assert encoder.pieces.encode(letters, num_threads=1) == [[rank] for rank in range(len(tokens))]


def test_empty_table_and_missing_ids(spark, tokens):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert byte_pairs.decode(byte_pairs.encode(empty, tokens), tokens).collect() == []
    missing = spark.createDataFrame([(None,)], "ids binary")
    assert byte_pairs.decode(missing, tokens).first()["decoded"] is None


def test_incomplete_vocabularies_are_refused(tokens):
    with pytest.raises(ValueError, match="single bytes"):
        byte_pairs.piece_model(tokens[:100])
    with pytest.raises(ValueError, match="gaps"):
        byte_pairs.read_ranks(b"YQ== 0\nYg== 2")
