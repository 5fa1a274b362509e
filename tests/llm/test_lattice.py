"""Tests for lattice likelihoods and training, checked against an enumeration of all segmentations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm.lattice import PRIOR_STRENGTH, Lattice, PieceTrie, score_documents
from tests.llm.support import documents, split_lowercase_words
from tests.support import assert_same_rows

MASSES = {
    b" ": 5.0,
    b"a": 4.0,
    b"b": 3.0,
    b" a": 2.0,
    b"ab": 2.0,
    b"aba": 1.0,
    b" bab": 1.0,
    "é".encode(): 0.01,
}


def normalise(masses):
    total = sum(masses.values())
    return {piece: mass / total for piece, mass in masses.items()}


PRIOR = normalise({bytes([byte]): 0.01 for byte in range(256)} | MASSES)


def enumerate_segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PRIOR:
            yield from (
                [data[:size], *rest] for rest in enumerate_segmentations(data[size:])
            )


def score_segmentations(text, model):
    """Return every segmentation of the full text with its probability."""
    encoded = (
        "".join(f" {word}" for word in split_lowercase_words(text)).encode() + b"\n"
    )
    return [
        (path, math.prod(map(model.get, path)))
        for path in enumerate_segmentations(encoded)
    ]


def log10_likelihood(text, model):
    return math.log10(
        sum(probability for _, probability in score_segmentations(text, model))
    )


def train_one_iteration(texts):
    masses = Counter(
        {piece: PRIOR_STRENGTH * probability for piece, probability in PRIOR.items()}
    )
    for text in texts:
        likelihood = 10 ** log10_likelihood(text, PRIOR)
        for path, probability in score_segmentations(text, PRIOR):
            for piece in path:
                masses[piece] += probability / likelihood
    return normalise(masses)


@pytest.mark.parametrize("common_words", [4, 1000])
def test_scores_are_sums_over_all_segmentations(spark, common_words):
    rows = [
        (1, "abab a"),
        (1, "abab a"),
        (2, "BABA\tAb\n"),
        (3, None),
        (4, "é aÉ"),
        (-1, "ababa b"),
        (None, " "),
    ]
    model = train_one_iteration(text for doc_id, text in rows if (doc_id or 0) > 0)
    scores_df = score_documents(
        documents(spark, rows),
        PieceTrie.of(MASSES),
        F.col("doc_id") < 0,
        1,
        common_words,
    )
    expected = [
        (
            doc_id,
            (doc_id or 0) <= 0,
            log10_likelihood(text, model),
            log10_likelihood(text, PRIOR),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        scores_df.select("doc_id", "held_out", "score", "vocabulary_score"), expected
    )


def test_very_long_word_does_not_underflow():
    trie = PieceTrie.of(MASSES)
    (score,) = Lattice(trie.steps, pa.array([b"x" * 20_000])).log_likelihoods(
        trie.weights
    )
    assert score == pytest.approx(np.log(PRIOR[b" "]) + 20_000 * np.log(PRIOR[b"x"]))


def test_score_equals_vocabulary_score_without_training_data(spark):
    (row,) = score_documents(
        documents(spark, [(1, "ab ab")]), PieceTrie.of(MASSES), F.lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.score == pytest.approx(row.vocabulary_score)


def test_empty_table(spark):
    assert (
        score_documents(
            documents(spark, []), PieceTrie.of(MASSES), F.lit(False)
        ).count()
        == 0
    )
