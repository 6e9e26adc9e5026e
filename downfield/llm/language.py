"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language gives every piece a
probability; a word's probability is the sum over all ways to cut it into pieces, computed by a
forward pass, and a text's is the product over its words.
"""

from __future__ import annotations

import collections
import itertools
from typing import Any

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.frames import map_texts

LABELLED_ROWS = 500
UNKNOWN = "und"
# Letters of a word that are scaled together; probabilities stay far from underflow within it.
RESCALE = 16
REMEMBERED = 300_000
# Words beyond this length are scored one at a time, so that short ones do not wait for them.
LONG_WORD = 256
_WORD = regex.compile(r"\p{L}+")


def read_vocabulary(path: str) -> list[str]:
    """The letter pieces of a SentencePiece model file, lower-cased, word starts unmarked."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lstrip("▁").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.isalpha())


class PieceModel:
    """Piece probabilities of several languages over one vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str], chances: np.ndarray) -> None:
        self.pieces = {p: i for i, p in enumerate(pieces)}
        self.longest_piece = max(map(len, pieces), default=1)
        self.languages = languages
        # One row per piece; then letters outside the vocabulary, then what is no piece at all.
        self.chances = chances
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    def __getstate__(self) -> dict[str, Any]:
        return self.__dict__ | {"known": {}, "scores": self.scores[:0]}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all its segmentations."""
        out = np.empty((len(words), len(self.languages)))
        order = sorted((i for i in range(len(words)) if len(words[i]) <= LONG_WORD), key=lambda i: len(words[i]))
        for at in range(0, len(order), 2048):
            group = order[at:at + 2048]
            out[group] = self._forward([words[i] for i in group])
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                out[i] = self._forward_one(word)
        return out

    def _forward_one(self, word: str) -> np.ndarray:
        """The forward pass over one long word, in time proportional to its length."""
        chances, find, missing = self.chances.tolist(), self.pieces.get, len(self.pieces)
        # Sums for the last ends of prefixes, as many as a piece has letters, under a common scale.
        recent = collections.deque([[1.0] * len(self.languages)], maxlen=self.longest_piece)
        scale = np.zeros(len(self.languages))
        for end in range(1, len(word) + 1):
            total = [0.0] * len(self.languages)
            for n in range(1, min(end, self.longest_piece) + 1):
                piece = find(word[end - n:end], missing if n == 1 else None)
                if piece is not None:
                    total = [t + c * r for t, c, r in zip(total, chances[piece], recent[-n], strict=True)]
            recent.append(total)
            if end % RESCALE == 0:
                top = np.array(recent).max(axis=0)
                scale += np.log(top)
                recent.extend((np.array(recent) / top).tolist())
        return np.log(recent[-1]) + scale

    def _forward(self, words: list[str]) -> np.ndarray:
        longest = max(map(len, words))
        # Sums for as many ends of prefixes as a piece has letters, newest first, under a common scale.
        recent = np.zeros((self.longest_piece, len(words), len(self.languages)))
        recent[0] = 1.0
        scale = np.zeros((len(words), len(self.languages)))
        result = np.zeros_like(scale)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        none, missing, find = len(self.pieces) + 1, len(self.pieces), self.pieces.get
        for end in range(1, longest + 1):
            reach = min(end, self.longest_piece)
            ids = np.array([[find(w[end - n:end], none) for w in words] for n in range(1, reach + 1)])
            ids[0][ids[0] == none] = missing
            met = np.flatnonzero((ids != none).any(axis=1))
            total = np.einsum("nwl,nwl->wl", self.chances[ids[met]], recent[met])
            recent = np.concatenate((total[None], recent[:-1]))
            ended = lengths == end
            if ended.any():
                result[ended] = np.log(total[ended]) + scale[ended]
            if end % RESCALE == 0:
                top = recent.max(axis=0)
                recent, scale = recent / top, scale + np.log(top)
        return result

    def text_scores(self, texts: list[str]) -> list[np.ndarray | None]:
        """Log probability of each text's words in each language; None without letters.

        Words that are new to this worker are scored together for all texts.
        """
        listed = [_WORD.findall(t.lower()) for t in texts]
        needed = {w for words in listed for w in words}
        if len(self.known) + len(needed) > REMEMBERED:
            # The words met first are mostly the frequent ones, so those stay.
            self.known = dict(itertools.islice(self.known.items(), REMEMBERED // 2))
            self.scores = self.scores[:len(self.known)]
        fresh = [w for w in needed if w not in self.known]
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.scores = np.concatenate((self.scores, self.word_scores(fresh)))
        return [self.scores[[self.known[w] for w in words]].sum(axis=0) if words else None
                for words in listed]


def count_pieces(docs: DataFrame, pieces: list[str], lang: str = "lang", text: str = "text") -> DataFrame:
    """`lang, piece, n`: how often each vocabulary piece occurs at any place of any word."""
    places = {p: i for i, p in enumerate(pieces)}
    longest = max(map(len, pieces), default=1)

    def counted(keys: list[Any], texts: list[str]) -> list[Any]:
        found: dict[tuple[str, int], int] = {}
        for language, body in zip(keys, texts, strict=True):
            for word in _WORD.findall(body.lower()):
                for start in range(len(word)):
                    for end in range(start + 1, min(start + longest, len(word)) + 1):
                        piece = places.get(word[start:end])
                        if piece is not None:
                            found[language, piece] = found.get((language, piece), 0) + 1
        return [[k[0] for k in found], [k[1] for k in found], list(found.values())]

    return (map_texts(docs, lang, text, counted, "lang string, piece int, n long")
            .groupBy("lang", "piece").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame, learn: Column, vocabulary: str,
                  bound: int = LABELLED_ROWS) -> PieceModel:
    """Piece probabilities of every language among the rows of `docs` that satisfy `learn`.

    Of each language about `bound` rows are used, chosen by a hash of the id, or all if there
    are fewer; rows without a language teach nothing. What comes back to the driver is one
    count per language and piece. A piece's probability is its share of all piece occurrences,
    smoothed by one half.
    """
    pieces = read_vocabulary(vocabulary)
    labelled = docs.where(learn & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    share = F.lit(0.0)
    for lang, n in labelled.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, min(1.0, bound / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    table = count_pieces(labelled.where(draw < share), pieces).toArrow()
    languages = sorted({*table.column("lang").to_pylist()})
    place = {x: i for i, x in enumerate(languages)}
    counts = np.full((len(pieces) + 2, len(languages)), 0.5)
    counts[table.column("piece").to_numpy(),
           [place[x] for x in table.column("lang").to_pylist()]] += table.column("n").to_numpy()
    counts[-1] = 0.0
    return PieceModel(pieces, languages, counts / counts.sum(axis=0))


def identify_language(docs: DataFrame, model: PieceModel, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """`doc_id, lang_pred, score` for every row; the score is the language's share of the likelihood.

    Whole texts are read. Texts that are null or have no letters are `und` with score 0, as are
    all texts if no language was learned. Equally likely languages go to the first by name.
    Repeated rows get equal answers; other columns are ignored.
    """
    def identified(keys: list[Any], texts: list[str]) -> list[Any]:
        names, scores = [], []
        for sums in model.text_scores(texts) if model.languages else [None] * len(texts):
            if sums is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            best = int(sums.argmax())
            names.append(model.languages[best])
            scores.append(float(1.0 / np.exp(np.maximum(sums - sums[best], -700.0)).sum()))
        return [keys, names, scores]

    return map_texts(docs, key, text, identified, "doc_id long, lang_pred string, score double")
