"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

A rank file lists the tokens of a byte-level vocabulary, earliest merge first. Such a vocabulary
is written here as a sentencepiece BPE model: every byte stands as one letter, a piece's score is
its negative rank, so that the earliest merge is taken first, and nothing is normalised. Texts are
cut by the vocabulary's split pattern, each part is encoded by itself, and ids are decoded through
the same table of pieces.
"""

from __future__ import annotations

import base64
import itertools
import struct
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from downfield.llm.frames import TEXTS_PER_CALL, map_texts

# The published split pattern of the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes are written as the 256 letters from U+0100 on, none of which is white space.
LETTERS = {byte: 0x100 + byte for byte in range(256)}

# Parts of texts whose ids one worker remembers, and the longest part worth remembering.
REMEMBERED = 400_000
REMEMBERED_LENGTH = 64


def read_ranks(lines: bytes) -> list[bytes]:
    """Tokens by rank from the lines of a rank file: a base64 token and its rank."""
    found = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    if sorted(found) != list(range(len(found))):
        raise ValueError("the ranks of a vocabulary must run from 0 without gaps")
    return [found[rank] for rank in range(len(found))]


def _number(value: int) -> bytes:
    """A protocol-buffer integer: seven bits a byte, lowest first."""
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _flag(field: int, value: int) -> bytes:
    return _number(field << 3) + _number(value)


def _nested(field: int, content: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(content)) + content


def as_letters(raw: bytes) -> str:
    return raw.decode("latin-1").translate(LETTERS)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the ranks of `tokens`.

    The library demands a piece for unknown characters. It comes last and is never used, as all
    256 bytes are tokens.
    """
    missing = {bytes([b]) for b in range(256)}.difference(tokens)
    if missing:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    pieces = [_nested(1, _nested(1, as_letters(token).encode()) + b"\x15" + struct.pack("<f", -rank))
              for rank, token in enumerate(tokens)]
    unknown = _nested(1, _nested(1, b"<unk>") + _flag(3, 2))
    # Model type BPE, number of pieces, id of the unknown piece.
    trainer = _flag(3, 2) + _flag(4, len(tokens) + 1) + _flag(40, len(tokens))
    # No dummy prefix, and white space neither removed nor escaped.
    normalizer = _nested(1, b"identity") + _flag(3, 0) + _flag(4, 0) + _flag(5, 0)
    return b"".join(pieces) + unknown + _nested(2, trainer) + _nested(3, normalizer)


class Encoder:
    """Ids of texts as little-endian 32-bit words. Frequent parts are encoded once per worker."""

    def __init__(self, model: bytes, split: str = SPLIT) -> None:
        self.model, self.split = model, split
        self.known: dict[str, bytes] = {}
        self.pieces: Any = None
        self.cut: Any = None

    def __getstate__(self) -> dict[str, Any]:
        return self.__dict__ | {"known": {}, "pieces": None, "cut": None}

    def _load(self) -> None:
        import regex
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_proto=self.model)
        self.cut = regex.compile(self.split).findall

    def encode(self, text: str) -> bytes:
        if self.pieces is None:
            self._load()
        parts = self.cut(text)
        fresh = list(set(parts).difference(self.known))
        if fresh:
            found = self.pieces.encode([as_letters(p.encode()) for p in fresh], num_threads=1)
            self.known.update(
                (part, np.array(ids, dtype="<u4").tobytes()) for part, ids in zip(fresh, found, strict=True))
        ids = b"".join(map(self.known.__getitem__, parts))
        for part in fresh:
            if len(part) > REMEMBERED_LENGTH:
                del self.known[part]
        if len(self.known) > REMEMBERED:
            # The parts met first are mostly the frequent ones, so those stay.
            self.known = dict(itertools.islice(self.known.items(), REMEMBERED // 2))
        return ids


def encode(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: `doc_id, n_tokens, ids`.

    `ids` is binary, four little-endian bytes a token, as training shards store them. Null and
    empty texts have no tokens. Repeated rows and rows without an id are each encoded, other
    columns are ignored, and an empty table gives no rows. The time for one unbroken run of
    letters grows little faster than its length, so texts of any length can be encoded.
    """
    encoder = Encoder(piece_model(tokens))

    def ids(keys: list[Any], texts: list[str]) -> list[Any]:
        found = [encoder.encode(t) for t in texts]
        return [keys, [len(i) // 4 for i in found], found]

    return map_texts(docs, key, text, ids, f"doc_id {docs.schema[key].dataType.simpleString()}, "
                                           "n_tokens long, ids binary")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add `decoded`, the bytes that `ids` stand for, to the rows of `encode`.

    The bytes are those of the text in UTF-8; null ids decode to null.
    """
    def joined(ids: bytes | None) -> bytes | None:
        return None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(at, TEXTS_PER_CALL)
                found = [joined(ids) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.mapInArrow(run, ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema) + ", decoded binary")
