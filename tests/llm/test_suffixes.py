"""Tests for suffix sorting and substring deduplication, checked against brute force."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.suffixes import bucket_pointers, remove_duplicate_substrings
from feedloom.session import overridden
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, simulate_shuffle_loss


def brute_force(rows, min_length):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, data in sorted(encoded_docs, key=lambda doc: -doc[1]):
        first_seen.update(
            (data[offset : offset + min_length], sort_key)
            for offset in range(len(data) - min_length + 1)
        )
    for doc_id, sort_key, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_length + 1):
            if first_seen[data[offset : offset + min_length]] < sort_key:
                duplicate_mask[offset : offset + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = remove_duplicate_substrings(
        documents(spark, rows), min_length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert_same_rows(actual, list(brute_force(rows, min_length)))


@given(
    st.lists(
        st.sampled_from([b"a" * 9, b"ab" * 7, b"\0", b"\xff"]), min_size=1, max_size=40
    ),
    st.integers(8, 60),
)
@settings(deadline=None, derandomize=True, database=None)
def test_bucket_pointers_match_suffix_order(chunks, depth):
    text = b"".join(chunks)
    pointers = bucket_pointers(
        np.frombuffer(text, np.uint8), np.arange(len(text), 0, -1), depth
    )
    windows = sorted(
        {
            (text[offset : offset + depth], pointers[offset])
            for offset in range(len(text) - depth + 1)
        }
    )
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(windows, windows[1:]))


def test_matches_brute_force_on_generated_and_edge_case_rows(spark, generated_rows):
    base_text = generate_text(40, "border").encode("ascii", "ignore").decode()
    boundary_rows = [
        (8000, base_text),
        (8001, f"<{base_text[:49]}>"),
        (8002, f"[{base_text[60:110]}]"),
        (8003, base_text[5:55]),
    ]
    split_match_rows = [(8004, base_text[120:150]), (8005, base_text[150:180])]
    assert_matches_brute_force(
        spark,
        [
            *generated_rows,
            *make_edge_case_rows(),
            *boundary_rows,
            *split_match_rows,
            (9999, make_edge_case_rows()[-1][1][3:]),
        ],
    )


@pytest.mark.parametrize("length", [50, 13])
def test_matches_brute_force_with_skewed_anchors(spark, length):
    shared_passage = generate_text(15, "everywhere")
    rng = random.Random(1)
    rows = [
        (n, f"{generate_text(9, n)} {shared_passage} {generate_text(9, -n)}")
        for n in range(1, 60)
    ]
    rows += [
        (100 + n, apply_random_edits(generate_text(80, "family"), 2, n))
        for n in range(30)
    ]
    rows += [
        (200 + n, "".join(rng.choices(["a" * 30, "b", "\0" * 20], k=25)))
        for n in range(20)
    ]
    assert_matches_brute_force(
        spark, rows + make_edge_case_rows()[:-1], length, crowd=4
    )


def test_result_is_complete_after_executor_loss(spark):
    rows = [(n, apply_random_edits(generate_text(80, n % 5), 3, n)) for n in range(100)]
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, shuffle_conf):
        result_rdd = (
            remove_duplicate_substrings(documents(spark, rows))
            .select("doc_id", "kept")
            .rdd
        )
    rows_before_loss = spark.sparkContext.runJob(result_rdd, list, list(range(4)))
    simulate_shuffle_loss(spark)
    rows_after_loss = spark.sparkContext.runJob(result_rdd, list, list(range(4, 8)))
    assert_same_rows(
        rows_before_loss + rows_after_loss,
        [
            (doc_id, retained_bytes)
            for doc_id, _, _, retained_bytes in brute_force(rows, 50)
        ],
    )


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])
