"""Tests for the built-in queries, checked against reference SQL and a generated dataset's labels and benchmark."""

import hashlib
import re
import statistics

import pyarrow.parquet as pq
import pytest

from feedloom.llm import queries, sql
from tests.llm.support import (
    assert_matches_sql,
    make_edge_case_rows,
    make_documents_table,
    write_folder,
)


def read_column_mapping(data_dir, table, key_column, value_column):
    return dict(
        zip(
            *pq.read_table(
                f"{data_dir}/{table}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory, generated_rows):
    extra_rows = [
        (8000, "a b\n\n \n \na b\na b \nA b\na b"),
        (8001, "x y z x y z x y"),
        (8002, "#*$%&|<>é"),
    ]
    return write_folder(
        tmp_path_factory.mktemp("odd"),
        documents=make_documents_table(
            generated_rows + make_edge_case_rows() + extra_rows
        ),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.lattice_scores, sql.WORD_COUNT_SCORES),
        (queries.quality_verdicts, sql.BASE_QUALITY),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
    ],
    ids=["scores", "quality", "near duplicates"],
)
def test_query_matches_reference_sql(spark, odd_folder, query, statement):
    assert_matches_sql(query(spark, odd_folder), statement, odd_folder)


def test_queries_return_expected_digests(spark, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = write_folder(
        tmp_path,
        documents=make_documents_table(
            [(1, "é" * 25), (2, f"<{'é' * 25}>"), (3, None), (4, "! !")]
        ),
    )
    assert sorted(map(tuple, queries.repeated_bytes(spark, data_dir).collect()))[
        1:3
    ] == [
        (2, 52, 50, 1, sha256_hex("<>")),
        (3, 0, 0, 0, sha256_hex("")),
    ]
    assert sorted(map(tuple, queries.bpe_round_trip(spark, data_dir).collect()))[
        2:
    ] == [
        (3, 0, sha256_hex(""), sha256_hex("")),
        (4, 2, sha256_hex("0 5145"), sha256_hex("! !")),
    ]


def test_quality_verdicts_agree_with_unseen_labels(spark, data_folders):
    labels = read_column_mapping(data_folders["medium"], "labels", "doc_id", "quality")
    verdicts = (
        queries.quality_verdicts(spark, data_folders["medium"])
        .filter("NOT base_failed")
        .collect()
    )
    kept_flags_by_label = {
        label: [row.kept for row in verdicts if labels.get(row.doc_id) == label]
        for label in (0, 1)
    }
    assert (
        statistics.mean(kept_flags_by_label[1]) > 0.98
        and statistics.mean(kept_flags_by_label[0]) < 0.1
    )


def test_training_improves_held_out_scores_and_low_quality_scores_lower(
    spark, data_folders
):
    labels = read_column_mapping(data_folders["medium"], "labels", "doc_id", "quality")
    held_out = (
        queries.lattice_scores(spark, data_folders["medium"])
        .filter("held_out")
        .collect()
    )
    assert all(row.vocabulary_score < row.score < 0 for row in held_out)
    low_quality_scores, high_quality_scores = (
        [
            row.score / row.n_tokens
            for row in held_out
            if labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert statistics.mean(low_quality_scores) < statistics.mean(high_quality_scores)


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_folders):
    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    data_dir = data_folders["medium"]
    items = [
        normalise_text(text)
        for text in read_column_mapping(
            data_dir, "benchmark", "item_id", "text"
        ).values()
    ]
    texts = {
        doc_id: normalise_text(text)
        for doc_id, text in read_column_mapping(
            data_dir, "documents", "doc_id", "text"
        ).items()
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir).collect()
        if row.contaminated
    }
    assert flagged_ids and flagged_ids == {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
