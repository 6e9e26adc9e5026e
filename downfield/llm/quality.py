"""Text quality by logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from downfield.llm.hashing import distinct, mix, pair_hashes, token_hashes
from downfield.llm.linear import chance, labelled_examples, score_texts, train

BUCKET_BITS = 18
LABELLED_ROWS = 20_000
_AGAIN = mix(np.array([1], dtype=np.uint64))[0]


def word_grams(text: str) -> np.ndarray:
    """Buckets of the distinct words and word pairs of a text.

    Runs of marks count as words. A word that repeats one of the two before it is written as a
    ditto mark, so that repetition is the same pair whatever the word.
    """
    words = token_hashes(text)
    said = words.copy()
    for back in (1, 2):
        said[back:][words[back:] == words[:-back]] = _AGAIN
    grams = np.concatenate((mix(words), pair_hashes(said))) if len(words) else words
    return distinct((grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int32) | 1)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column,
                bound: int = LABELLED_ROWS) -> np.ndarray:
    """Weights from at most `bound` rows of `labels` (`doc_id`, `quality`) that satisfy `learn`."""
    examples, wanted = labelled_examples(docs, labels, "quality", learn, word_grams, bound)
    return train(examples, wanted, 1 << BUCKET_BITS)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """`doc_id, score` for every document: the chance that it is of good quality.

    Whole texts are scored. Null and empty texts have no words and get the model's base score.
    Repeated rows get equal scores; other columns are ignored.
    """
    return score_texts(docs, word_grams, weights)


def keep_good(docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """The rows of `docs` whose text scores at least `threshold`, with all their columns."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [chance(weights[word_grams(text.as_py() or "")].sum() + weights[0]) >= threshold
                    for text in batch.column("text")]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
