"""Vectorized NumPy helpers for Arrow batches: byte buffers, word splitting, hashing and run detection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2**20

Batches = Iterable[pa.RecordBatch]

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the sizes of contiguous groups."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's last element, is below `limit`."""
    chunk_starts, _ = find_runs(sizes_to_offsets(sizes)[:-1] // limit)
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about `limit` bytes of `column`."""
    # Workers are reused, and Arrow's allocator retains memory freed by earlier tasks.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for chunk in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[chunk]


def rebatch_by_group(batches: Batches, keys: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans multiple batches. The input must be sorted by `keys`."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        group_starts, _ = find_runs(*(batch[key].to_numpy() for key in keys))
        if last_start := int(group_starts[-1]):
            yield pa.concat_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their boundary offsets. `texts` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of `to_flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def make_struct_array(**fields: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text counts of the runs of true values in `mask`, split at text boundaries."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[1:] & mask[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` integer at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + _GOLDEN
    for shift, factor in ((30, _MIX_A), (27, _MIX_B)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
    blocks = sliding_integers(data, "<u8")
    lengths = ends - starts

    def hash_block(block_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block_bytes = blocks[block_starts] << (
            64 - 8 * np.minimum(remaining, 8)
        ).astype(np.uint64)
        return mix(block_bytes + remaining.astype(np.uint64) * _MIX_B)

    hashes = hash_block(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ranges] - 1) // 8
    range_idx, block_idx = spread(extra_blocks)
    block_starts = starts[long_ranges][range_idx] + 8 * (block_idx + 1)
    hashes[long_ranges] += np.add.reduceat(
        hash_block(block_starts, ends[long_ranges][range_idx] - block_starts),
        sizes_to_offsets(extra_blocks)[:-1],
    )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of hashes of the ASCII-lowercased words, and the word count of each text."""
    data, offsets = to_flat_bytes(pc.ascii_lower(texts))
    starts, ends, word_counts = find_spans(~is_whitespace(data), offsets)
    return hash_ranges(data, starts, ends), word_counts


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each word. The caller must drop n-grams that run past the end of a text."""
    ngrams, covered = word_hashes, 1
    while covered < n:
        step = min(covered, n - covered)
        extended = ngrams ^ ngrams >> 29
        extended *= _GOLDEN
        extended[:-step] += ngrams[step:]
        ngrams, covered = extended, covered + step
    return mix(ngrams)


def count_remaining_words(word_counts: np.ndarray) -> np.ndarray:
    """Return the number of words from each word (inclusive) to the end of its text."""
    return np.repeat(sizes_to_offsets(word_counts)[1:], word_counts) - np.arange(
        word_counts.sum()
    )


def sliding_argmin(priorities: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum 32-bit priority in the window starting at each index."""
    minima = priorities.astype(np.uint64)
    minima <<= 32
    minima |= np.arange(len(minima), dtype=np.uint64)
    scratch, covered = np.empty_like(minima), 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        np.minimum(minima[:-step], minima[step:], out=scratch[:-step])
        scratch[-step:] = minima[-step:]
        minima, scratch, covered = scratch, minima, covered + step
    return minima.astype(np.uint32)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable sort order of uint32 keys. Sorting packed (key, index) values is faster than `argsort`."""
    return np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    ).astype(np.uint32)


def search_sorted_keys(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each hashed key in `sorted_keys`, or -1 if it is missing.

    A bitmap of the low bits filters out most missing keys before the binary search.
    """
    mask = (1 << (16 * len(sorted_keys)).bit_length()) - 1
    bitmap = np.zeros(mask + 1, bool)
    bitmap[(sorted_keys & mask).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(keys & mask).view(np.int64)])
    positions = np.minimum(
        np.searchsorted(sorted_keys, keys[candidates]), len(sorted_keys) - 1
    )
    indices = np.full(len(keys), -1)
    indices[candidates] = np.where(
        sorted_keys[positions] == keys[candidates], positions, -1
    )
    return indices
