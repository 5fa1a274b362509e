"""Exact substring deduplication: use suffix sorting to remove text that also occurs in an earlier document.

Suffixes are sorted by bucket-pointer refinement (Schürmann and Stoye, 2007) up to the minimum match
length, so suffixes in the same bucket start with the same *window* of bytes. The suffix array of a corpus
does not fit on one machine, so it is built in partitions. Each window is partitioned by its *anchor*
(minimizer), the short substring with the lowest hash. Equal windows have equal anchors and are always
co-located. Adjacent windows usually share an anchor and are shuffled together as one *fragment* of text.

1. Shuffle only the anchors to find candidate spans, whose anchors occur in more than one document.
2. Shuffle the fragments of those spans and sort their suffixes. This compares the actual bytes, so
   hash collisions cannot affect the result.
3. Merge the windows that share a bucket with an earlier document into spans, and remove those spans.

Hot anchors are pre-aggregated and redistributed to avoid partition skew: see `_combine_hot_fragments`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.buckets import (
    PARCELS,
    ROW_LAYOUT,
    Records,
    plan_buckets,
    partition_by_document,
    concatenate,
    find_hot_keys,
    extract_row_keys,
    take,
    deduplicate_batches,
)
from feedloom.llm.corpus import (
    ROW_KEY_COLUMNS,
    ROW_KEY_SCHEMA,
    remove_spans,
    prepare_for_packing,
    select_keyed_texts,
    stored_steps,
)
from feedloom.workspace import materialize

# Suffixes are initially bucketed by their first eight bytes, which compare as a single integer.
NGRAM_BYTES = 8

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_SPAN_LAYOUT = {**ROW_LAYOUT, "start": "i4", "end": "i4"}
_ANCHOR_LAYOUT = {
    **ROW_LAYOUT,
    "start": "i4",
    "windows": "u1",
    "check": "u4",
    "crowded": "?",
}
_TEXT_BYTES_PER_BUCKET = 2**21
_WINDOW_BATCH_SIZE = 2**17
_HOT_BATCH_SIZE = 2**16


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor: each run's anchor hash, `start`, number of `windows` and offset in `data`."""

    anchors: np.ndarray
    records: Records
    data: np.ndarray
    at: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 50, crowd: int = 2048
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the removed `spans` (byte `start` and exclusive `end`, ordered and maximal)
    and the `kept` bytes for every row. Matches are found in the original input and never cross documents;
    repeats within one document are retained. A removal may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty. Rows with equal ids are not deduplicated against each other, and null ids
    sort last. Other columns are ignored. Anchors that occur `crowd` times are hot and are spread across tasks.
    """
    if not NGRAM_BYTES <= min_bytes <= 400:
        raise ValueError(f"min_bytes must lie between {NGRAM_BYTES} and 400")
    spark = docs.sparkSession
    texts, corpus_size = prepare_for_packing(select_keyed_texts(docs))

    def compute_spans(
        df: DataFrame, layout: dict[str, str], emit: Callable, find_spans: Callable
    ) -> DataFrame:
        """Bucket the records that `emit` produces from `df`, run `find_spans` per bucket and group by document."""
        record_plan, span_plan = (
            plan_buckets(spark, fields, corpus_size, _TEXT_BYTES_PER_BUCKET)
            for fields in (layout, _SPAN_LAYOUT)
        )
        packed_records = df.mapInArrow(
            lambda batches: record_plan.pack(emit(batches, min_bytes, hot_anchors)),
            PARCELS,
        )
        packed_spans = record_plan.apply(
            packed_records,
            lambda buckets: span_plan.pack(
                partition_by_document(find_spans(bucket, min_bytes))
                for bucket in buckets
            ),
            PARCELS,
        )
        return span_plan.apply(
            packed_spans, _spans_per_document, f"{ROW_KEY_SCHEMA}, spans {_SPANS_TYPE}"
        )

    with stored_steps(spark) as save:
        hot_anchors = find_hot_keys(
            texts, partial(_iter_anchor_hashes, min_bytes), save, crowd
        )
        candidates = materialize(
            compute_spans(texts, _ANCHOR_LAYOUT, _emit_anchors, _find_shared_anchors),
            "suspects",
        )
    duplicates = compute_spans(
        texts.join(candidates, ROW_KEY_COLUMNS),
        _fragment_layout(min_bytes),
        _emit_fragments,
        _find_duplicate_spans,
    )

    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return texts.join(duplicates, ROW_KEY_COLUMNS, "left").select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(F.col("text"), spans).cast("binary").alias("kept"),
    )


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array, for suffixes of at least `depth` bytes.

    Pointers are ordered by the suffixes' first `depth` bytes, and are equal if and only if those bytes are.
    A bucket whose suffixes share `prefix_length` bytes is refined by sorting on the pointers at that offset.
    Those pointers were just refined too, so each pass doubles the prefix length. Singleton buckets are skipped.
    """
    suffixes = np.flatnonzero(suffix_lengths >= NGRAM_BYTES)
    keys = arrays.sliding_integers(data, ">u8")[suffixes].astype(np.uint64)
    ranks = np.arange(1, len(suffixes) + 1, dtype=np.uint32)
    pointers = np.zeros(len(data) + depth, np.uint32)
    prefix_length = NGRAM_BYTES
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        run_starts, run_lengths = arrays.find_runs(keys[order])
        bucket_starts = np.repeat(ranks[run_starts], run_lengths)
        pointers[suffixes] = bucket_starts
        if prefix_length == depth:
            return pointers[: len(data)]
        offset = min(prefix_length, depth - prefix_length)
        prefix_length += offset
        unsorted = np.flatnonzero(
            np.repeat(run_lengths > 1, run_lengths)
            & (suffix_lengths[suffixes] >= prefix_length)
        )
        suffixes = suffixes[unsorted]
        ranks = ranks[unsorted]
        keys = (
            bucket_starts[unsorted].astype(np.uint64) << 32
            | pointers[suffixes + offset]
        )


def _anchor_bytes(length: int) -> int:
    """Return the anchor size, about half a window: long enough to be selective, short enough for many windows to share."""
    return 4 * max(length // 8, 1)


def _fragment_bytes(length: int) -> int:
    return 2 * length - _anchor_bytes(length)


def _fragment_layout(length: int) -> dict[str, str]:
    """Return the fragment record layout. Each window covers `reach` bytes; zero `windows` marks a known duplicate."""
    return {
        **ROW_LAYOUT,
        "start": "i4",
        "windows": "u1",
        "reach": "i4",
        "text": f"V{_fragment_bytes(length)}",
    }


def _iter_runs(batches: arrays.Batches, length: int) -> Iterator[_AnchorRuns]:
    """Yield the anchor runs in each text's `spans`, or in the whole text if that column is absent."""
    for batch in arrays.split_batches(deduplicate_batches(batches)):
        data, offsets = arrays.to_flat_bytes(batch["text"])
        if "spans" in batch.schema.names:
            rows, _ = arrays.spread(batch["spans"].value_lengths().to_numpy())
            starts, ends = (
                field.to_numpy() for field in batch["spans"].flatten().flatten()
            )
        else:
            rows = np.arange(len(batch))
            starts = np.zeros(len(batch), int)
            ends = np.diff(offsets)

        span_idx, segment_idx = arrays.spread(
            np.maximum((ends - starts - length) // _WINDOW_BATCH_SIZE + 1, 0)
        )
        rows = rows[span_idx]
        starts = starts[span_idx] + segment_idx * _WINDOW_BATCH_SIZE
        sizes = np.minimum(ends[span_idx] - starts, _WINDOW_BATCH_SIZE + length - 1)
        for chunk in arrays.chunk_by_size(sizes, _WINDOW_BATCH_SIZE):
            data_starts, bounds = offsets[rows[chunk]] + starts[
                chunk
            ], arrays.sizes_to_offsets(sizes[chunk])
            chunk_data = np.concatenate(
                [
                    data[start : start + size]
                    for start, size in zip(data_starts, sizes[chunk])
                ]
            )
            anchors, run_segments, run_starts, window_counts = _split_into_runs(
                chunk_data, bounds, length
            )
            run_fields = {
                "start": starts[chunk][run_segments]
                + run_starts
                - bounds[run_segments],
                "windows": window_counts,
            }
            yield _AnchorRuns(
                anchors,
                extract_row_keys(batch, rows[chunk][run_segments]) | run_fields,
                chunk_data,
                run_starts,
            )


def _split_into_runs(
    data: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor hash, segment index, start and window count for the text segments between `bounds`."""
    anchor_size = _anchor_bytes(length)
    four_grams = arrays.sliding_integers(data, "<u4").copy()
    hashes = np.ones(len(data), np.uint32)
    for offset in range(0, anchor_size, 4):
        hashes[: len(data) - offset] += four_grams[offset:]
        hashes *= np.uint32(0x9E3779B1)
    anchor_offsets = arrays.sliding_argmin(hashes, length - anchor_size + 1)

    start_limits = bounds[1:] - length + 1
    is_run_start = np.append(True, anchor_offsets[1:] != anchor_offsets[:-1])
    is_run_start[bounds[:-1]] = is_run_start[start_limits] = True
    run_starts = np.flatnonzero(is_run_start)
    run_segments = np.searchsorted(bounds, run_starts, "right") - 1
    in_bounds = run_starts < start_limits[run_segments]
    anchor_starts = anchor_offsets[run_starts[in_bounds]].astype(np.int64)
    window_counts = np.diff(run_starts, append=len(data))
    return (
        arrays.hash_ranges(data, anchor_starts, anchor_starts + anchor_size),
        run_segments[in_bounds],
        run_starts[in_bounds],
        window_counts[in_bounds],
    )


def _iter_anchor_hashes(length: int, batches: arrays.Batches) -> Iterator[np.ndarray]:
    return (runs.anchors for runs in _iter_runs(batches, length))


def _emit_anchors(
    batches: arrays.Batches, length: int, crowded: Broadcast
) -> Iterator[tuple[np.ndarray, Records]]:
    """Yield partition keys and anchor records. Hot anchors are always candidates, so they need not be co-located."""
    for anchors, records, _, _ in _iter_runs(batches, length):
        is_hot = arrays.search_sorted_keys(crowded.value[0], anchors) >= 0
        yield np.where(is_hot, partition_by_document(records)[0], anchors), records | {
            "check": anchors,
            "crowded": is_hot,
        }


def _find_shared_anchors(bucket: Records, length: int) -> Records:
    order = arrays.stable_argsort(bucket["check"])
    run_starts, run_lengths = arrays.find_runs(bucket["check"][order])
    docs = bucket["doc"][order]
    in_multiple_docs = np.repeat(
        np.minimum.reduceat(docs, run_starts) < np.maximum.reduceat(docs, run_starts),
        run_lengths,
    )
    shared = take(bucket, order[in_multiple_docs | bucket["crowded"][order]])
    return shared | {"end": shared["start"] + shared["windows"] + length - 1}


def _emit_fragments(
    batches: arrays.Batches, length: int, crowded: Broadcast
) -> Iterator[tuple[np.ndarray, Records]]:
    hot_buffer, buffered_count = [], 0
    for anchors, records, data, run_starts in _iter_runs(batches, length):
        text = _extract_padded_bytes(
            data, run_starts, records["windows"] + length - 1, _fragment_bytes(length)
        )
        fragments = records | {"reach": np.full(len(run_starts), length), "text": text}
        is_hot = arrays.search_sorted_keys(crowded.value[0], anchors) >= 0
        yield anchors[~is_hot], take(fragments, ~is_hot)
        hot_buffer.append(take(fragments, is_hot))
        buffered_count += is_hot.sum()
        if buffered_count >= _HOT_BATCH_SIZE:
            yield from _combine_hot_fragments(concatenate(hot_buffer), length)
            hot_buffer, buffered_count = [], 0
    if buffered_count:
        yield from _combine_hot_fragments(concatenate(hot_buffer), length)


def _combine_hot_fragments(
    fragments: Records, length: int
) -> Iterator[tuple[np.ndarray, Records]]:
    """Combine the fragments of hot anchors map-side by sorting their suffixes before the shuffle.

    Most windows match an earlier document locally and are confirmed as duplicates. The rest are shuffled
    individually, keyed by a hash of the whole window, which spreads one anchor's windows across all buckets.
    """
    fragment_idx, window_offsets, pointers, is_duplicate = _flag_duplicate_windows(
        fragments, length
    )
    starts = fragments["start"][fragment_idx] + window_offsets
    width = _fragment_bytes(length)
    windows = take(fragments, fragment_idx, ROW_KEY_COLUMNS) | {
        "start": starts,
        "end": starts + length,
    }

    def to_fragments(
        spans: Records, windows_per_fragment: int, text: np.ndarray
    ) -> Records:
        counts = np.full(len(text), windows_per_fragment)
        return spans | {
            "windows": counts,
            "reach": spans["end"] - spans["start"],
            "text": text,
        }

    known_duplicates = _merge_spans(take(windows, is_duplicate), ROW_KEY_COLUMNS)
    yield partition_by_document(
        to_fragments(
            known_duplicates, 0, np.zeros(len(known_duplicates["start"]), f"V{width}")
        )
    )

    windows |= {"pointer": pointers, "at": fragment_idx * width + window_offsets}
    candidates = _merge_spans(
        take(windows, ~is_duplicate), [*ROW_KEY_COLUMNS, "pointer"]
    )
    data = fragments["text"].view(np.uint8)
    offsets = candidates["at"]
    text = _extract_padded_bytes(data, offsets, np.full(len(offsets), length), width)
    yield arrays.hash_ranges(data, offsets, offsets + length), to_fragments(
        candidates, 1, text
    )


def _extract_padded_bytes(
    data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        offsets
    ]
    rows *= np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None]
    return rows.view(f"V{width}").ravel()


def _flag_duplicate_windows(fragments: Records, length: int) -> tuple[np.ndarray, ...]:
    """Return each window's fragment index, offset and bucket pointer, and whether it occurs in an earlier document."""
    width = _fragment_bytes(length)
    texts = arrays.from_flat_bytes(
        fragments["text"].view(np.uint8), np.arange(len(fragments["text"]) + 1) * width
    )
    encoded = texts.dictionary_encode()
    dictionary_idx = encoded.indices.to_numpy().astype(np.int64)
    sizes = np.zeros(len(encoded.dictionary), np.int16)
    np.maximum.at(
        sizes, dictionary_idx, fragments["windows"].astype(np.int16) + length - 1
    )
    suffix_lengths = (sizes[:, None] - np.arange(width, dtype=np.int16)).ravel()
    pointers = bucket_pointers(
        arrays.to_flat_bytes(encoded.dictionary)[0], suffix_lengths, length
    )

    fragment_idx, window_offsets = arrays.spread(fragments["windows"])
    window_pointers = pointers[
        dictionary_idx[fragment_idx] * width + window_offsets
    ].astype(np.intp)
    docs = fragments["doc"][fragment_idx]
    earliest_doc = np.full(len(pointers) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest_doc, window_pointers, docs)
    return (
        fragment_idx,
        window_offsets,
        window_pointers,
        earliest_doc[window_pointers] < docs,
    )


def _find_duplicate_spans(bucket: Records, length: int) -> Records:
    fragment_idx, window_offsets, _, is_duplicate = _flag_duplicate_windows(
        bucket, length
    )
    fragment_idx, window_offsets = (
        fragment_idx[is_duplicate],
        window_offsets[is_duplicate],
    )
    run_starts, run_lengths = arrays.find_runs(
        fragment_idx, window_offsets - np.arange(len(window_offsets))
    )
    known_duplicate_idx = np.flatnonzero(bucket["windows"] == 0)
    spans = take(
        bucket,
        np.append(fragment_idx[run_starts], known_duplicate_idx),
        [*ROW_KEY_COLUMNS, "start", "reach"],
    )
    first, last = (
        np.pad(offset, (0, len(known_duplicate_idx)))
        for offset in (
            window_offsets[run_starts],
            window_offsets[run_starts] + run_lengths - 1,
        )
    )
    return spans | {
        "start": spans["start"] + first,
        "end": spans["start"] + last + spans["reach"],
    }


def _merge_spans(spans: Records, group_keys: Sequence[str]) -> Records:
    """Sort the spans within each group and merge those that overlap or are adjacent."""
    spans = take(spans, np.lexsort([spans[name] for name in ("start", *group_keys)]))
    _, group_sizes = arrays.find_runs(*(spans[name] for name in group_keys))
    group_offsets = np.repeat(np.arange(len(group_sizes)) << 32, group_sizes)
    running_max_end = np.maximum.accumulate(group_offsets + spans["end"])
    run_starts = np.flatnonzero(
        group_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    return take(spans, run_starts) | {
        "end": np.maximum.reduceat(spans["end"], run_starts)
    }


def _spans_per_document(buckets: Iterable[Records]) -> Iterator[pa.RecordBatch]:
    for bucket in buckets:
        spans = _merge_spans(bucket, ROW_KEY_COLUMNS)
        run_starts, run_lengths = arrays.find_runs(
            *(spans[name] for name in ROW_KEY_COLUMNS)
        )
        span_lists = arrays.make_list_array(
            run_lengths,
            arrays.make_struct_array(start=spans["start"], end=spans["end"]),
        )
        yield pa.record_batch(
            take(spans, run_starts, ROW_KEY_COLUMNS) | {"spans": span_lists}
        )
