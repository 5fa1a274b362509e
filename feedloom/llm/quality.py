"""Filter out documents that are outliers within their language and source.

A fixed threshold tuned for English prose rejects German for its long words and forums for their symbols.
Instead, each signal is summarised per language and source in a mergeable quantile sketch, and the
thresholds are Tukey fences around that group's quartiles. Unlike a percentile cutoff, this rejects nothing
in a group without outliers. Each task aggregates its own rows and only sketches are shuffled, so a source
that dominates the corpus causes no skew. Texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    broadcast_if_small,
    select_keyed_texts,
    row_key,
    text_or_empty,
)
from feedloom.workspace import materialize, unique_name

# Base rules for every group: minimum word count, and maximum percentage of words in repeated trigrams.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)


class Signal(NamedTuple):
    """A ratio of two counts. `min_spread` is the minimum interquartile range (IQR), for near-constant values."""

    name: str
    counted: str
    per: str
    min_spread: float
    has_floor: bool = False


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, has_floor=True),
    Signal("symbols", "n_symbols", "n_words", 0.025),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.08),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("punctuation", "n_marks", "word_chars", 0.025),
)

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?"
_REPEAT_WINDOW = 3


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Compute `COUNT_COLUMNS` for every row, alongside its `doc_id`, row key, `lang` and `source`."""
    metadata_schema = f"doc_id bigint, {ROW_KEY_SCHEMA}, lang string, source string"
    schema = ", ".join([metadata_schema, *(f"{name} bigint" for name in COUNT_COLUMNS)])
    return select_keyed_texts(docs, *_group_columns()).mapInArrow(_count, schema)


def fit_thresholds(
    metrics: DataFrame, iqr_multiplier: float = 4.0, min_group: int = 100
) -> DataFrame:
    """Fit each signal's `low` and `high` thresholds per `lang` and `source`.

    Thresholds lie `iqr_multiplier` IQRs beyond the quartiles of the documents that pass the base rules.
    A group with fewer than `min_group` such documents falls back to its language's thresholds, or to the
    corpus-wide thresholds if the language is also too small.
    """
    passes_base_rules = ~_fails_base_rules()
    quartiles = [
        F.percentile_approx(
            F.when(passes_base_rules, _signal_ratio(s)), [0.25, 0.75]
        ).alias(s.name)
        for s in SIGNALS
    ]
    rollup_stats = metrics.rollup("lang", "source").agg(
        F.grouping_id().alias("level"),
        F.count_if(passes_base_rules).alias("size"),
        F.struct(*quartiles).alias("quartiles"),
    )
    levels = materialize(rollup_stats, "quartiles")
    reliable_quartiles = F.when(F.col("size") >= min_group, F.col("quartiles"))
    groups = levels.filter("level = 0").select(
        "lang", "source", reliable_quartiles.alias("of_group")
    )
    languages = levels.filter("level = 1").select(
        "lang", reliable_quartiles.alias("of_language")
    )
    effective_quartiles = F.coalesce(
        "of_group",
        "of_language",
        levels.filter("level = 3").select("quartiles").scalar(),
    )

    def build_thresholds(signal: Signal) -> Column:
        q1, q3 = (F.col("quartiles")[signal.name][i] for i in (0, 1))
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
        low = q1 - margin if signal.has_floor else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(
            signal.name
        )

    resolved = groups.join(languages, "lang").withColumn(
        "quartiles", effective_quartiles
    )
    return materialize(
        resolved.select("lang", "source", *map(build_thresholds, SIGNALS)), "limits"
    )


def evaluate_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the `compute_metrics` output with `base_failed`, `outliers` (out-of-range signals) and `kept`.

    A null text has no words and fails the base rules. A null language or source is treated as an empty
    string. Every row gets a result, even with a null or duplicate id, and thresholds are inclusive.
    Other columns are ignored. `settings` are passed to `fit_thresholds`.
    """
    metrics = materialize(compute_metrics(docs), "measured")
    outliers = [
        F.when(
            ~_signal_ratio(s).between(F.col(s.name)["low"], F.col(s.name)["high"]),
            s.name,
        )
        for s in SIGNALS
    ]
    return (
        metrics.join(fit_thresholds(metrics, **settings), ["lang", "source"])
        .select(*metrics.columns, F.array_compact(F.array(*outliers)).alias("outliers"))
        .withColumn("base_failed", _fails_base_rules())
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def drop_low_quality(docs: DataFrame, **settings: float) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    key_column = unique_name("rejected")

    def build_join_key(doc: Column, version: Column) -> Column:
        # Include the group: the same id and text can get a different result under another language or source.
        return F.struct(doc, version, F.xxhash64(*_group_columns()).alias("group"))

    rejected = (
        evaluate_quality(docs, **settings)
        .filter("NOT kept")
        .select(build_join_key(*map(F.col, ROW_KEY_COLUMNS)).alias(key_column))
    )
    rejected_keys = broadcast_if_small(materialize(rejected.distinct(), "rejected"))
    return docs.join(
        rejected_keys, build_join_key(*row_key()) == F.col(key_column), "left_anti"
    )


def _group_columns() -> list[Column]:
    return [text_or_empty(name).alias(name) for name in ("lang", "source")]


def _signal_ratio(signal: Signal) -> Column:
    return F.try_divide(signal.counted, signal.per)


def _fails_base_rules() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _count(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        counts = _compute_counts(*arrays.to_flat_bytes(batch["text"]))
        metadata = batch.drop_columns("text")
        yield pa.record_batch(
            [*metadata.columns, *(counts[name] for name in COUNT_COLUMNS)],
            [*metadata.schema.names, *COUNT_COLUMNS],
        )


def _compute_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, offsets))

    def count_bytes_where(mask: np.ndarray) -> np.ndarray:
        return count_per_text(np.flatnonzero(mask))

    def count_bytes_in(byte_values: bytes) -> np.ndarray:
        return count_bytes_where(
            np.logical_or.reduce([data == byte for byte in byte_values])
        )

    is_whitespace = arrays.is_whitespace(data)
    starts, ends, n_words = arrays.find_spans(~is_whitespace, offsets)
    is_repeated = _repeated_window_mask(arrays.hash_ranges(data, starts, ends), n_words)

    line_starts, line_ends, _ = arrays.find_spans(data != ord("\n"), offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts = line_starts[has_word]
    line_ends = line_ends[has_word]
    n_lines = count_per_text(line_starts)
    line_hashes = _salt_hashes_by_text(
        arrays.hash_ranges(data, line_starts, line_ends), n_lines
    )
    _, first_occurrences = np.unique(line_hashes, return_index=True)

    is_continuation_byte = data >> 6 == 2
    return {
        "n_words": n_words,
        "word_chars": np.diff(offsets)
        - count_bytes_where(is_whitespace | is_continuation_byte),
        "n_symbols": count_bytes_in(_SYMBOLS),
        "n_dup_lines": n_lines
        - count_per_text(np.sort(line_starts[first_occurrences])),
        "n_repeat_words": count_per_text(starts[is_repeated]),
        "n_lines": n_lines,
        "n_capitals": count_bytes_where((data >= ord("A")) & (data <= ord("Z"))),
        "n_marks": count_bytes_in(_PUNCTUATION),
    }


def _salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt each hash with its text's index so that hashes match only within the same text."""
    return hashes + np.repeat(arrays.mix(np.arange(len(counts))), counts)


def _repeated_window_mask(word_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    window_starts = np.flatnonzero(
        arrays.count_remaining_words(counts) >= _REPEAT_WINDOW
    )
    window_hashes = _salt_hashes_by_text(
        arrays.hash_ngrams(word_hashes, _REPEAT_WINDOW), counts
    )[window_starts]
    sorted_hashes = np.sort(window_hashes)
    window_starts = window_starts[
        arrays.search_sorted_keys(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], window_hashes
        )
        >= 0
    ]
    mask = np.zeros(len(word_hashes), bool)
    for offset in range(_REPEAT_WINDOW):
        mask[window_starts + offset] = True
    return mask
