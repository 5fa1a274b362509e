"""Tests that byte-level BPE matches tiktoken and round-trips exactly."""

import base64
import random
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import bpe
from feedloom.llm.corpus import resolve_tokenizer_path
from feedloom.llm.queries import BPE_RANKS_FILE
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import FEW_LARGE_EXAMPLES, assert_same_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "'s",
    "'LL",
    *"'aÉ7½!漢",
]


@pytest.fixture(scope="module")
def public():
    return load_tokenizers(resolve_tokenizer_path(BPE_RANKS_FILE))


def load_tokenizers(path):
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.load_vocabulary(path), reference_encoding


def assert_matches_tiktoken(spark, rows, vocabulary, reference_encoding):
    expected = [
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.round_trip(documents(spark, rows), vocabulary), expected)


def test_matches_tiktoken_on_generated_and_edge_case_rows(
    spark, public, generated_rows
):
    long_words = [
        "a" * 30_001,
        "x" + "a" * 5000,
        " " * 3000 + "x",
        generate_text(3000, 1).replace(" ", ""),
        "=-" * 700,
    ]
    rows = [
        *generated_rows,
        *make_edge_case_rows(),
        *enumerate([*long_words, "<|endoftext|>"], 8000),
    ]
    assert_matches_tiktoken(spark, rows, *public)


@settings(FEW_LARGE_EXAMPLES, max_examples=3)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), min_size=4, max_size=12).map(
            "".join
        ),
        min_size=150,
        max_size=150,
    )
)
def test_matches_tiktoken_on_whitespace_and_contractions(spark, public, texts):
    assert_matches_tiktoken(spark, list(enumerate(texts)), *public)


def test_matches_tiktoken_on_long_words_with_random_merge_ranks(spark, tmp_path):
    rng = random.Random(2)
    merged_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(merged_tokens, 40)
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), n) for n, t in enumerate(tokens))
    )
    texts = [
        "".join(rng.choices("ab", k=size))
        for size in (9, 255, 256, 257, 384, 385, 2000)
    ]
    rows = list(enumerate([*texts, *(token.decode() for token in merged_tokens)]))
    assert_matches_tiktoken(spark, rows, *load_tokenizers(tmp_path / "ranks"))


def test_decodes_valid_null_and_invalid_token_ids(spark, public):
    vocabulary, _ = public
    encoded = bpe.encode(documents(spark, [(1, "Grüße \U0001f642")]), vocabulary)
    edge_cases = spark.createDataFrame(
        [(2, None), (3, []), (None, [0, None, -4, 10**9])], encoded.schema
    )
    expected = [
        (1, "Grüße \U0001f642".encode()),
        (2, b""),
        (3, b""),
        (None, "!\ufffd\ufffd\ufffd".encode()),
    ]
    assert_same_rows(bpe.decode(encoded.union(edge_cases), vocabulary), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_encodes_empty_input(spark, public, rows):
    assert_matches_tiktoken(spark, rows, *public)
