"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

Which documents share a sequence depends on their lengths alone, and there are at most as many
lengths as a sequence has tokens. So the plan is made on counts per length: again and again, a
subset-sum search over the available lengths finds the fullest combination that holds the
longest piece left, and that combination is taken out as often as the counts allow. The plan's
size is bounded by the sequence length; the pieces themselves are numbered and placed in
parallel.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from downfield.llm.frames import map_texts, written

SEQUENCE_TOKENS = 2048
SEPARATOR = bytes(4)
REMEMBERED = 400_000
# Closing marks after a letter: a-z, or one of U+00C0 to U+00FF but the signs for times and divided by.
# > and ] stay, since special tokens can end in them.
_MARKS = rb"!-/:-=?@\[\\^-`{-~"
_STOP = re.compile(rb"([%b](?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[%b]*)(?=\s)"
                   % (_MARKS, _MARKS))
# Put after each new word, so that the ids of many words tokenised at once can be told apart.
FENCE = "\x7f"
# Pieces that are numbered together, within one length.
PIECES_PER_BLOCK = 20_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _without_case(raw: bytes) -> bytes:
    """A text with A-Z as a-z, so that fewer different words are tokenised.

    Texts in which case can matter stay as they are: those with an opening of special tokens, which
    are known by their exact spelling, and those with marks that join a letter of one case only.
    """
    return raw if b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw else raw.lower()


class Tokens:
    """Token ids of texts as little-endian 32-bit words.

    The vocabulary ignores the case of letters and never joins characters across white space or
    a letter with a mark, so a text is cut there and each part is tokenised once per worker.
    """

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}
        self.tokenizer: Any = None
        self.fence = np.zeros(0, dtype="<u4")

    def __getstate__(self) -> dict[str, Any]:
        return self.__dict__ | {"known": {}, "tokenizer": None}

    def _load(self) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.vocabulary)
        self.fence = self._ids([FENCE])

    def _ids(self, words: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def _learn(self, parts: list[bytes]) -> None:
        """Tokenise new parts many at a time, each closed by a fence that tells them apart.

        Where the fence is not one token, or occurs in the parts themselves, they go in singly.
        """
        for at in range(0, len(parts), 1000):
            group = parts[at:at + 1000]
            ids = self._ids([f"{part.decode()} {FENCE}" for part in group])
            ends = np.flatnonzero(ids == self.fence[0]) if len(self.fence) == 1 else []
            if len(ends) != len(group):
                self.known.update((part, self._ids([part.decode()]).tobytes()) for part in group)
                continue
            raw, start = ids.tobytes(), 0
            for part, end in zip(group, (4 * ends).tolist(), strict=True):
                self.known[part] = raw[start:end]
                start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            self._load()
        parts = [_STOP.sub(rb" \1", _without_case(t.encode("utf-8", "replace"))).split() for t in texts]
        needed = set().union(*parts)
        if len(self.known) + len(needed) > REMEMBERED:
            # The words met first are mostly the frequent ones, so those stay.
            self.known = dict(itertools.islice(self.known.items(), REMEMBERED // 2))
        fresh = [part for part in needed if part not in self.known]
        if fresh:
            self._learn(fresh)
        return [b"".join(map(self.known.__getitem__, part)) for part in parts]


def tokenized_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token runs to pack: `doc_id, piece, start, length, ids_crc32`.

    A document is its ids and a closing 0; one longer than `size` is cut into pieces of `size`.
    `vocabulary` is the content of a tokenizers JSON file.
    """
    tokens = Tokens(vocabulary)

    def cut(keys: list[Any], texts: list[str]) -> list[Any]:
        rows: list[tuple[Any, ...]] = []
        for name, ids in zip(keys, tokens.encode(texts), strict=True):
            ids += SEPARATOR
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                run = ids[at:at + 4 * size]
                rows.append((name, piece, at // 4, len(run) // 4, zlib.crc32(run)))
        return [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 5

    return map_texts(docs, key, text, cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths from `counts` whose sum comes closest to `room` without passing it.

    Bit i of a growing integer says whether some choice sums to i. Longer lengths enter first,
    and the search ends once the room can be filled.
    """
    sums, steps = 1, []
    full, mask = 1 << room, (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (sums | sums << length) & mask
            if grown == sums:
                break
            steps.append((length, sums))
            sums = grown
            if sums & full:
                break
        if sums & full:
            break
    left, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Combinations of lengths and how many sequences take each, for all counted pieces."""
    counts = {n: k for n, k in counts.items() if k > 0}
    plan = []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = [longest, *fullest({n: k for n, k in counts.items() if k > 0}, size - longest)]
        counts[longest] += 1
        uses = {n: len(list(group)) for n, group in itertools.groupby(sorted(chosen))}
        times = min(counts[n] // k for n, k in uses.items())
        plan.append((chosen, times))
        for n, k in uses.items():
            counts[n] -= k * times
            if not counts[n]:
                del counts[n]
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """Per length, rows of first rank, uses a sequence, first sequence and offset, by rank."""
    taken: dict[int, int] = {}
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for chosen, times in plan:
        offset = 0
        for length, group in itertools.groupby(sorted(chosen, reverse=True)):
            uses = len(list(group))
            rows.setdefault(length, []).append((taken.get(length, 0), uses, sequence, offset))
            taken[length] = taken.get(length, 0) + uses * times
            offset += uses * length
        sequence += times
    return {n: np.array(r, dtype=np.int64) for n, r in rows.items()}


def numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0 as `rank`, without gaps.

    A length is split into blocks in proportion to the table, so that one that very many pieces
    share is not numbered by one task.
    """
    blocks = 1 + sum(counts.values()) // PIECES_PER_BLOCK
    split = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = split.groupBy("length", "block").count().select(
        "length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")
    return (split.withColumn("place", F.row_number().over(within) - 1)
            .join(first, ["length", "block"]).withColumn("rank", F.col("first") + F.col("place")))


def pack(docs: DataFrame, vocabulary: str, folder: str, size: int = SEQUENCE_TOKENS,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in sequences of at most `size` tokens, as few as can be found.

    Returns one row per piece: `doc_id, piece, start, length, ids_crc32, sequence_id, offset`.
    Null and empty texts are one closing token. Only documents longer than `size` are cut.
    Repeated rows and rows without an id are each packed; other columns are ignored. An empty
    table gives no rows. The pieces are written under `folder`, so texts are tokenised once.
    """
    pieces = written(tokenized_pieces(docs, vocabulary, size, key, text), f"{folder}/pieces")
    # One count per length: at most `size` rows.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(plan_sequences(counts, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(n).to_numpy() for n in ("length", "rank"))
            sequences, offsets = np.zeros_like(ranks), np.zeros_like(ranks)
            for length in np.unique(lengths):
                here, table = lengths == length, slots[int(length)]
                first, uses, sequence, offset = table[
                    np.searchsorted(table[:, 0], ranks[here], side="right") - 1].T
                sequences[here] = sequence + (ranks[here] - first) // uses
                offsets[here] = offset + (ranks[here] - first) % uses * length
            kept = [batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences), pa.array(offsets)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered(pieces, counts).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
