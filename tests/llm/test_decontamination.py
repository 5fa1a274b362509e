"""Tests for benchmark contamination detection. All questions are synthetic."""

import pytest

from feedloom.llm.decontamination import filter_uncontaminated, flag_contaminated
from feedloom.session import overridden
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, get_executed_plan

QUESTION_TEMPLATE = "{} walks {} {} to school, and {} walks {} {} more than {} does. How far do {} and {} walk in all?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ann", 3, "km", "Bob", 2, "km", "Ann", "Ann", "Bob"
)
PERTURBED_QUESTION = QUESTION_TEMPLATE.format(
    "Mary Lou",
    "1,200.5",
    "miles",
    "Émile",
    17,
    "miles",
    "Mary Lou",
    "Mary Lou",
    "Émile",
)
SHORT_QUESTION = "which of these nine words is the very longest"
NUMERIC_TABLE_TEXT = "totals " + " ".join(map(str, range(20)))

CASES = {
    "verbatim": (ORIGINAL_QUESTION, True, False),
    "in capitals": (ORIGINAL_QUESTION.upper(), True, False),
    "in title case": (ORIGINAL_QUESTION.title(), True, False),
    "in title case with other numbers": (
        ORIGINAL_QUESTION.replace("3", "40").title(),
        True,
        True,
    ),
    "under a long heading": (
        f"{generate_text(12, 'heading').title()}\n{PERTURBED_QUESTION}",
        True,
        True,
    ),
    "other words in title case": (generate_text(20_000, "title").title(), False, False),
    "one endless word in capitals": ("A'B" * 100_000, False, False),
    "in lower case and laid out anew": (
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"),
        True,
        False,
    ),
    "other names, numbers and units": (PERTURBED_QUESTION, True, True),
    "two different renamings": (
        f"{PERTURBED_QUESTION} {PERTURBED_QUESTION.replace('Émile', 'Kim')}",
        True,
        True,
    ),
    "a word added": (
        ORIGINAL_QUESTION.replace("more than", "more really than"),
        True,
        False,
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Cy", 3, "km", "Di", 2, "hours", "Ed", "Flo", "Gus"),
        False,
        False,
    ),
    "only the beginning": (" ".join(ORIGINAL_QUESTION.split()[:12]), False, False),
    "all of a short item": (SHORT_QUESTION, True, False),
    "an item shorter than a window": ("what is 2 plus 2", True, False),
    "such an item with other numbers": ("what is 3 plus 3", False, False),
    "the same table": (NUMERIC_TABLE_TEXT, True, False),
    "another table of numbers": (
        "totals " + " ".join(map(str, range(50, 70))),
        False,
        False,
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "what is 2 plus 2"),
        (6, NUMERIC_TABLE_TEXT),
    ]
    return spark.createDataFrame(
        [(*item, 0, 0) for item in items],
        "item_id bigint, text string, hash int, doc int",
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_flags_contaminated_documents(spark, benchmark, max_broadcast_bytes):
    cases = list(enumerate(CASES.values()))
    rows = [
        (n, f"{generate_text(30, n)}.\n{text}\n{generate_text(30, -n)}")
        for n, (text, _, _) in cases
    ] + make_edge_case_rows()
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        flagged_df = flag_contaminated(
            documents(spark, rows), benchmark, max_broadcast_bytes=max_broadcast_bytes
        )
        plan = get_executed_plan(flagged_df)
    assert (
        ("Broadcast" in plan) == (max_broadcast_bytes > 0)
        and "Python" not in plan
        and "InArrow" not in plan
    )

    expected = [
        (n, contaminated, int(contaminated), reparameterised)
        for n, (_, contaminated, reparameterised) in cases
    ]
    expected += [(doc_id, False, 0, False) for doc_id, _ in make_edge_case_rows()]
    assert_same_rows(
        [
            (r.doc_id, r.contaminated, r.n_items, r.reparameterised)
            for r in flagged_df.collect()
        ],
        expected,
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10_000])
def test_items_shorter_than_window_require_full_match(spark, max_broadcast_bytes):
    english_question = "When did Mary Lou Smith win the Garden Prize?"
    chinese_question = "哪一条河最长？"
    benchmark_df = spark.createDataFrame(
        [(1, english_question), (2, chinese_question), (3, "?!")],
        "item_id bigint, text string",
    )
    contaminated_texts = [
        english_question,
        f"Quiz {english_question[:-1]} Nobody knows",
        english_question.upper(),
        chinese_question,
        "请问哪一条河最长呢",
    ]
    clean_texts = [
        english_question.replace("Smith", "Jones"),
        english_question.replace("Prize", "Prizes"),
        "哪一条河最短？",
        "?!",
        None,
    ]
    docs_df = documents(spark, list(enumerate(contaminated_texts + clean_texts)))
    flagged_rows = (
        flag_contaminated(
            docs_df, benchmark_df, max_broadcast_bytes=max_broadcast_bytes
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_items for row in flagged_rows] == [1] * len(contaminated_texts) + [
        0
    ] * len(clean_texts)


def test_filter_keeps_clean_rows_sharing_id_with_contaminated_rows(spark, benchmark):
    clean_rows = [(1, "clean"), (None, None), (2, "x"), (2, "x")]
    docs_df = documents(
        spark,
        [
            (1, PERTURBED_QUESTION),
            (1, PERTURBED_QUESTION),
            (None, ORIGINAL_QUESTION),
            *clean_rows,
        ],
    )
    filtered_df = filter_uncontaminated(docs_df, benchmark)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).count() == 0
    assert (
        filter_uncontaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
