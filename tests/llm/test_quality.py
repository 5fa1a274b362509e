"""Tests for adaptive quality thresholds. Low-quality samples are built by corrupting synthetic text."""

import pytest

from feedloom.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows


def make_symbol_heavy_text(seed):
    return " ".join(
        f"#{word}" if index % 2 else word for index, word in enumerate(words(80, seed))
    )


@pytest.fixture(scope="module")
def corpus():
    plain_rows = [(n, generate_text(80, n), "en", "news") for n in range(60)]
    symbol_heavy_rows = [
        (100 + n, make_symbol_heavy_text(n), "en", "forum") for n in range(12)
    ]
    long_word_rows = [
        (200 + n, " ".join(word * 2 for word in words(80, n)), "de", "news")
        for n in range(12)
    ]
    return plain_rows + symbol_heavy_rows + long_word_rows


def test_thresholds_adapt_to_language_and_source(spark, corpus):
    outlier_candidates = [
        (300, make_symbol_heavy_text(0), "en", "news"),
        (301, generate_text(80, 1), "de", "news"),
        (302, generate_text(80, 2).upper(), "en", "news"),
        (303, "!! ".join(words(80, 3)), "en", "news"),
        (
            304,
            generate_text(80, 4)
            + "".join(f"\n{line}\n{n}" for n in range(2) for line in "abcdef")
            + "\nx" * 9,
        ),
        (305, make_symbol_heavy_text(5), "en", "too small a source"),
        (306, " ".join(word * 2 for word in words(80, 6)), "de", None),
        (307, make_symbol_heavy_text(7), None, None),
    ]
    quality_df = evaluate_quality(
        documents(spark, corpus + outlier_candidates), min_group=10
    )
    reasons = [
        "symbols",
        "word_length",
        "capitals",
        "punctuation",
        "duplicate_lines",
        "symbols",
        None,
        "symbols",
    ]
    expected = [
        (300 + n, False, [reason]) for n, reason in enumerate(reasons) if reason
    ]
    assert_same_rows(
        quality_df.filter("NOT kept").select("doc_id", "base_failed", "outliers"),
        expected,
    )


def test_filter_preserves_columns_and_applies_per_group_thresholds(spark, corpus):
    docs_df = documents(
        spark,
        [
            *corpus,
            corpus[0],
            (100, make_symbol_heavy_text(0), "en", "news"),
            (None, generate_text(80, 9)),
        ],
    )
    filtered_df = drop_low_quality(
        docs_df.union(documents(spark, make_edge_case_rows()[:6])), min_group=10
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df, docs_df.filter("NOT (doc_id <=> 100 AND source = 'news')")
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "too short")]],
    ids=["no rows", "nothing to learn from"],
)
def test_without_usable_documents(spark, rows):
    assert_same_rows(
        evaluate_quality(documents(spark, rows)).select("doc_id", "kept"),
        [(n, False) for n, _ in rows],
    )
