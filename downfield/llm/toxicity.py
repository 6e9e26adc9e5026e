"""Toxicity scoring of texts whose words may be disguised.

Disguised spellings are read as a noisy channel: someone meant a plain word and sent it with
look-alike characters (`m0r0n`), spaces or dots between the letters (`m o r o n`) or repeated
letters (`morooon`). Every such stretch becomes a lattice of what each character may stand for,
and a Viterbi search picks the reading that is likeliest under a character trigram model counted
over all documents. The restored words are then scored by a sparse linear model.

Some spellings have two good readings, and both are scored: a look-alike at the edge of a word can
be a letter or a mark (`(lown`), and a doubled letter can be meant or not (`morron`).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.hashing import distinct, token_hashes
from downfield.llm.linear import labelled_examples, score_texts, train

# What a character may stand for besides itself.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
JOINTS = " .-_*"
# Marks that end a word or sentence; after the last letter they need not be letters.
CLOSING = "!?.,;:\"')]}*_-"

# Costs of the channel, in nats: a look-alike, a look-alike that parts two letters, a dropped
# repeat, a dropped joint.
SWAP_COST, BREAK_COST, REPEAT_COST, JOINT_COST = 1.0, 4.0, 0.5, 0.5

ALPHABET = " abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýÿœ"
SIZE = 64
BUCKET_BITS = 18
LABELLED_ROWS = 20_000
# Restored stretches that a worker remembers.
REMEMBERED = 200_000

_CODES = np.zeros(1 << 16, dtype=np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
_LETTER = {c: i for i, c in enumerate(ALPHABET)}
_SPACED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
_SPACE, _MARK, _STRONG, _LETTERS = 0, 1, 2, 3
_ROLES = np.full(1 << 16, _LETTERS, dtype=np.int8)
_ROLES[:ord("a")] = _ROLES[ord("z") + 1:128] = _MARK
_ROLES[[0x20, *range(0x09, 0x0E)]] = _SPACE
_ROLES[[ord(c) for c in {*"0123456789", *LOOK_ALIKES}]] = _STRONG


def count_trigrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """`code, n`: how often each character trigram occurs in all texts, at most 64**3 rows.

    Letters outside the alphabet, digits and marks all count as word ends.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** 3, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                units = np.frombuffer((value.as_py() or "").lower().encode("utf-16-le", "replace"), "<u2")
                codes = _CODES[units]
                codes = codes[(codes > 0) | (np.concatenate(([1], codes[:-1])) > 0)]
                codes = np.concatenate(([0, 0], codes, [0]))
                np.add.at(total, codes[:-2] * SIZE ** 2 + codes[1:-1] * SIZE + codes[2:], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counts = docs.select(text).mapInArrow(count, "code long, n long")
    return counts.groupBy("code").agg(F.sum("n").alias("n"))


def character_model(trigrams: DataFrame) -> np.ndarray:
    """Cost in nats of each character after the two before it, as a 64 x 64 x 64 array.

    Trigram shares are mixed with those of pairs and single characters, so that no reading has
    an infinite cost. Without any text all characters cost the same.
    """
    counts = np.zeros(SIZE ** 3)
    table = trigrams.toArrow()
    counts[table.column("code").to_numpy()] = table.column("n").to_numpy()
    three = counts.reshape(SIZE, SIZE, SIZE)
    two, one = three.sum(axis=0), three.sum(axis=(0, 1))
    single = (one + 1) / (one.sum() + SIZE)
    pair = (two + 5 * single) / (two.sum(axis=1, keepdims=True) + 5)
    return -np.log((three + 5 * pair) / (three.sum(axis=2, keepdims=True) + 5))


def readings(text: str, at: int) -> list[tuple[str, float]]:
    """What the character at one place may stand for, with its cost; empty if it is dropped."""
    char = text[at]
    if char in _LETTER and char != " ":
        # Two in a row are ordinary spelling.
        repeat = text[at - 1:at] == char and char * 3 in text[max(0, at - 2):at + 3]
        return [(char, 0.0), ("", REPEAT_COST)] if repeat else [(char, 0.0)]
    inside = char in LOOK_ALIKES and text[at - 1:at].isalpha() and text[at + 1:at + 2].isalpha()
    found = [(" ", BREAK_COST * inside)] + [(c, SWAP_COST) for c in LOOK_ALIKES.get(char, "")]
    if char in JOINTS:
        found.append(("", JOINT_COST))
    return found


def restore(text: str, costs: np.ndarray, whole: bool = False) -> str:
    """The likeliest plain reading of a lower-case stretch of text, by Viterbi search.

    With `whole`, every look-alike before the closing marks is read as a letter. The state is the
    last two characters of the reading. The work is linear in the length.
    """
    inner = len(text.rstrip(CLOSING)) if whole else 0
    best: dict[tuple[int, int], float] = {(0, 0): 0.0}
    back: list[dict[tuple[int, int], tuple[tuple[int, int], str]]] = []
    for at in range(len(text)):
        ahead: dict[tuple[int, int], float] = {}
        came: dict[tuple[int, int], tuple[tuple[int, int], str]] = {}
        options = readings(text, at)
        if at < inner and text[at] in LOOK_ALIKES:
            options = [(char, extra) for char, extra in options if char != " "]
        for state, cost in best.items():
            for char, extra in options:
                if not char or (char == " " and state[1] == 0):
                    after, total = state, cost + extra
                else:
                    code = _LETTER[char]
                    after, total = (state[1], code), cost + extra + costs[state[0], state[1], code]
                if total < ahead.get(after, np.inf):
                    ahead[after], came[after] = total, (state, char)
        best = ahead
        back.append(came)
    state = min(best, key=lambda s: best[s] + costs[s[0], s[1], 0] * (s[1] != 0))
    read = []
    for came in reversed(back):
        state, char = came[state]
        read.append(char)
    return " ".join("".join(reversed(read)).split())


def disguised_tokens(units: np.ndarray) -> list[tuple[int, int]]:
    """Spans of the tokens of a lower-case text, in UTF-16 units, that may hide a plain word.

    These have a look-alike or digit beside a letter, another mark between letters, or a letter
    three times in a row.
    """
    roles = np.concatenate((_ROLES[units], np.zeros(3, dtype=np.int8)))
    one, two, three, four = (roles[i:len(units) + i] for i in range(4))
    after, later = np.append(units[1:], 0), np.append(units[2:], (0, 0))[:len(units)]
    letter, mark = one == _LETTERS, (two == _MARK) | (two == _STRONG)
    odd = letter & mark & ((three == _LETTERS) | ((three > _SPACE) & (four == _LETTERS)))
    odd |= (one == _STRONG) & (two == _LETTERS)
    odd |= letter & (two == _STRONG)
    odd |= letter & (units == after) & (after == later)
    spots = np.flatnonzero(odd)
    if not len(spots):
        return []
    gaps = np.concatenate(([-1], np.flatnonzero(one == _SPACE), [len(units)]))
    at = np.unique(np.searchsorted(gaps, spots))
    return list(zip((gaps[at - 1] + 1).tolist(), gaps[at].tolist(), strict=True))


def _units(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-16-le", "replace"), dtype="<u2")


def single_letters(text: str) -> str:
    """The text with every run of one letter cut to a single letter."""
    units = _units(text)
    again = (units[1:] == units[:-1]) & (_ROLES[units[1:]] == _LETTERS)
    return units[np.concatenate(([True], ~again))[:len(units)]].tobytes().decode("utf-16-le")


class Reader:
    """Reads texts under one character model; remembers the stretches it has restored."""

    def __init__(self, costs: np.ndarray) -> None:
        self.costs = costs
        self.known: dict[str, str] = {}

    def __getstate__(self) -> dict[str, Any]:
        return {"costs": self.costs, "known": {}}

    def _restored(self, stretch: str) -> str:
        read = self.known.get(stretch)
        if read is None:
            read = restore(stretch, self.costs)
            if any(c in LOOK_ALIKES for c in stretch):
                other = restore(stretch, self.costs, whole=True)
                read = read if other == read else f"{read} {other}"
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(stretch) < 64:
                self.known[stretch] = read
        return read

    def plain(self, text: str) -> str:
        """The whole text in lower case with its disguised stretches restored.

        Where look-alikes can be marks or letters, both readings stand one after the other.
        """
        text = _SPACED.sub(lambda m: self._restored(m[0]), text.lower())
        units = _units(text)
        out, done = [], 0
        for start, end in disguised_tokens(units):
            token = units[start:end].tobytes().decode("utf-16-le")
            out += [units[done:start].tobytes().decode("utf-16-le"), self._restored(token)]
            done = end
        return "".join([*out, units[done:].tobytes().decode("utf-16-le")])

    def features(self, text: str) -> np.ndarray:
        """Distinct buckets of the restored words of a text and of their first letters.

        Words with doubled letters are also taken with single ones.
        """
        plain = self.plain(text)
        hashes = np.concatenate([token_hashes(t, heads=(4, 5)) for t in (plain, single_letters(plain))])
        return distinct((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) | 1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column,
                 bound: int = LABELLED_ROWS) -> tuple[Reader, np.ndarray]:
    """Character model of all `docs`, and weights from at most `bound` labelled rows.

    `labels` has `doc_id` and `toxic`; only rows that satisfy `learn` are used.
    """
    reader = Reader(character_model(count_trigrams(docs)))
    examples, wanted = labelled_examples(docs, labels, "toxic", learn, reader.features, bound)
    return reader, train(examples, wanted, 1 << BUCKET_BITS, rate=1.0, l1=5.0)


def score_toxicity(docs: DataFrame, reader: Reader, weights: np.ndarray) -> DataFrame:
    """`doc_id, score` for every document: the chance that it is toxic.

    Whole texts are read. Null and empty texts, and those without letters, get the model's base
    score. Repeated rows get equal scores; other columns are ignored.
    """
    return score_texts(docs, reader.features, weights)
