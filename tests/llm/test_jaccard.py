"""Tests for the grouped prefix-filter Jaccard join, checked against a brute-force all-pairs comparison."""

import math
from itertools import combinations
from unittest.mock import patch

import pytest

from feedloom.llm import jaccard
from feedloom.workspace import ScratchSpace
from tests.llm.support import (
    documents,
    apply_random_edits,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_same_rows


def brute_force(rows, percent, size):
    shingle_sets = []
    for _, text in rows:
        tokens = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(tokens[start : start + size])
                for start in range(max(len(tokens) - size, 0) + 1)
            }
            if tokens
            else set()
        )
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        ids = [rows[index][0] for index in component]
        yield doc_id, len(shingles), min(
            ids, key=lambda id_: math.inf if id_ is None else id_
        )


def assert_matches_brute_force(spark, rows, percent=75, size=5, **options):
    result_df = jaccard.similar_documents(
        documents(spark, rows), percent, size, **options
    )
    assert_same_rows(
        result_df.select("doc_id", "n_shingles", "component_id"),
        list(brute_force(rows, percent, size)),
    )


def test_matches_brute_force_on_generated_edge_case_and_borderline_rows(
    spark, generated_rows
):
    tokens = words(200, "line")
    at_threshold = [
        (8000, " ".join(tokens[:44])),
        (8001, " ".join(tokens[:34])),
        (8002, " ".join(tokens[11:44])),
    ]
    transitive_chain = [
        (8200 - step, " ".join(tokens[60 + 5 * step : 110 + 5 * step]))
        for step in range(14)
    ]
    random_variants = [
        (8300 + n, apply_random_edits(generate_text(120, "no original"), 1 + n % 4, n))
        for n in range(60)
    ]
    assert_matches_brute_force(
        spark,
        [
            *generated_rows,
            *make_edge_case_rows(),
            *at_threshold,
            *transitive_chain,
            *random_variants,
        ],
        crowd=12,
    )


def test_custom_threshold_and_shingle_size_on_small_vocabulary(spark):
    rows = [
        (n, " ".join("abcd"[ord(word[0]) % 4] for word in words(2 + n % 9, n)))
        for n in range(120)
    ]
    assert_matches_brute_force(spark, rows, percent=62, size=2)


def test_large_cluster_avoids_all_pairs_verification(spark):
    rows = [
        (n, apply_random_edits(generate_text(200, "family"), n % 3, n))
        for n in range(600)
    ]
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.filter("left.label <> right.label").count()
        )
        return original_verify(candidates_df, *args)

    with patch.object(jaccard, "_verified", count_and_verify):
        result_df = jaccard.similar_documents(documents(spark, rows), crowd=100)
    assert {row.component_id for row in result_df.collect()} == {0}
    assert sum(candidate_counts) < 2 * len(rows)


def test_near_misses_are_not_verified_against_every_cluster_member(spark):
    """Documents with nine and three edits at disjoint positions fall just below the similarity threshold."""

    def make_variant(doc_id, edit_positions):
        return doc_id, " ".join(
            f"own{doc_id}" if pos in edit_positions else f"word{pos}"
            for pos in range(400)
        )

    members = [
        make_variant(n, positions)
        for n, positions in enumerate(combinations(range(10, 110, 10), 3))
    ]
    near_misses = [
        make_variant(500 + n, positions)
        for n, positions in enumerate(combinations(range(200, 300, 10), 9))
    ]
    candidate_counts = []
    original_verify = jaccard._verified

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(
            candidates_df.filter("left.label <> right.label").count()
        )
        return original_verify(candidates_df, *args)

    with patch.object(jaccard, "_verified", count_and_verify):
        assert_matches_brute_force(spark, members + near_misses)
    assert sum(candidate_counts) < 2 * len(members + near_misses)


def test_small_intermediate_files_do_not_trigger_auto_broadcast(spark, capsys):
    original_save = ScratchSpace.save
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def explain_and_save(scratch, df):
        df.explain()
        return original_save(scratch, df)

    with patch.object(ScratchSpace, "save", explain_and_save):
        assert_matches_brute_force(
            spark,
            [
                (n, apply_random_edits(generate_text(200, "family"), n, n))
                for n in range(3)
            ],
        )
    plans = capsys.readouterr().out
    assert "Join" in plans and "BroadcastExchange" not in plans
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_deduplication_keeps_one_document_per_component(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    docs_df = documents(
        spark,
        [
            (3, text),
            (3, text),
            (4, apply_random_edits(text, 1, 1)),
            (None, other_text),
            (6, None),
            (7, None),
        ],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (None, other_text), (6, None), (7, None)],
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard.similar_documents(documents(spark, []), percent=0)
