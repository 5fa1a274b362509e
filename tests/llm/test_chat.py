"""Tests for formatting and parsing conversations. All turns are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import chat
from tests.support import FEW_LARGE_EXAMPLES, get_executed_plan

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_FRAGMENTS = [
    "<s>",
    "</s>",
    "<image>",
    "&",
    "lt;",
    "amp;",
    "#10;",
    "\n",
    "\U0001f642",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(SPECIAL_FRAGMENTS), max_size=6).map("".join)


def format_chat_samples(spark, rows, **options):
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumns(
        {"parts": F.lit(1), "sample": F.lit(2)}
    )
    samples = chat.format_conversations(chat.as_text_parts(messages), **options)
    text = F.col("text")
    return samples.withColumns(
        {
            "turns": chat.parse_turns(text),
            "loss": chat.extract_masked_text(text, F.col("loss_spans")),
        }
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is <image> \U0001f642?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    nan_duration_audio = {"type": "audio", "seconds": float("nan")}
    assistant_parts = [
        {"text": "Yes"},
        None,
        {"type": "video", "uri": "v"},
        nan_duration_audio,
        {"text": "."},
    ]
    part_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in chat.PART_FIELDS.items()
    )
    rows = [
        (1, 1, "assistant", assistant_parts, 0),
        (1, 0, "user", user_parts, 0),
        (1, 2, "user", None, 0),
    ]
    messages = spark.createDataFrame(
        rows,
        f"conv_id int, turn int, role string, parts array<struct<{part_ddl}>>, uri int",
    )

    samples = chat.format_conversations(messages)
    (sample,) = samples.collect()
    assert sample.text == (
        "<s>user\n<image>Is &lt;image> \U0001f642?<audio><document></s>"
        "<s>assistant\nYes<attachment><audio>.</s><s>user\n</s>"
    )
    assert [tuple(attachment)[1:] for attachment in sample.attachments] == [
        (0, "image", "cat.png", 3),
        (0, "audio", "purr.wav", 38),
        (0, "document", "cats.pdf", 512),
        (1, "attachment", "v", 256),
        (1, "audio", None, 256),
    ]
    assert all(
        sample.text.startswith(f"<{attachment.kind}>", attachment.start)
        for attachment in sample.attachments
    )
    assert [
        sample.text[start : start + length] for start, length in sample.loss_spans
    ] == ["Yes", "."]
    assert (sample.n_turns, sample.attachment_tokens) == (3, 1065)
    assert "Python" not in get_executed_plan(samples)


@settings(FEW_LARGE_EXAMPLES, max_examples=4)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT),
        min_size=60,
        max_size=60,
    )
)
def test_arbitrary_turns_round_trip_exactly(spark, turns):
    (sample,) = format_chat_samples(
        spark, [(1, index, *turn) for index, turn in enumerate(turns)][::-1]
    ).collect()
    assert list(map(tuple, sample.turns)) == turns
    assert sample.loss == "".join(text for role, text in turns if role == "assistant")


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "é<" * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *((1, 5, "user", text) for text in "baa"),
    ]
    samples = format_chat_samples(
        spark, [*rows, (None, -1, "assistant", long_text)]
    ).orderBy("conv_id", F.asc_nulls_last("sample"))
    assert [
        (row.conv_id, row.n_samples, list(map(tuple, row.turns)), row.loss)
        for row in samples.collect()
    ] == [
        (None, 1, [("assistant", long_text)], long_text),
        (1, 2, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], ""),
        (1, 2, [("user", "last")], ""),
    ]


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(7, turn, "assistant", str(turn)) for turn in range(1000)]
    samples = (
        format_chat_samples(spark, rows, turns_per_sample=64)
        .orderBy("sample")
        .collect()
    )
    assert [(row.n_samples, row.n_turns) for row in samples] == [(16, 64)] * 15 + [
        (16, 40)
    ]
    assert "".join(row.loss for row in samples) == "".join(map(str, range(1000)))


def test_empty_table(spark):
    assert format_chat_samples(spark, []).count() == 0
