"""Byte-level BPE encoding and decoding, implemented as DuckDB SQL that runs inside each task.

Texts are split into words, and each word becomes one row per token position. A recursive query joins
those rows to the merge table and merges each word's leftmost pair of minimum rank, until no mergeable
pairs remain. Decoding joins ids to the vocabulary and aggregates their bytes in order.

Words repeat often, so each worker caches results and runs SQL only for cache misses. No shuffle is
needed. DuckDB runs embedded, in memory and single-threaded, so a failed task can simply be retried.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.corpus import text_or_empty

# Pre-tokenization pattern used to train the public byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token spanning bytes `start` to `stop`, and the next token. Merging a pair removes its
# row, extends the following row and updates `next` on the preceding row. The best pair is selected by
# packing rank, start and stop into one integer, so ties resolve to the leftmost pair.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next, done) AS (
    SELECT word, start, start + 1, token, next, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN tokens.start = best.stop THEN best.start ELSE tokens.start END,
           tokens.stop,
           CASE WHEN tokens.start = best.stop THEN best.rank ELSE token END,
           CASE WHEN tokens.stop = best.start THEN best.rank ELSE next END,
           best.rank IS NULL
    FROM tokens LEFT JOIN (
        SELECT word, (pair >> 32)::INT AS rank, (pair >> 16 & 65535)::INT AS start, (pair & 65535)::INT AS stop
        FROM (
            SELECT word, min(rank * 4294967296 + start * 65536 + stop) AS pair
            FROM tokens JOIN merges USING (token, next)
            WHERE NOT done
            GROUP BY word
        )
    ) AS best USING (word)
    WHERE NOT done AND tokens.start IS DISTINCT FROM best.start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

DECODE_TOKENS_SQL = """
SELECT unhex(string_agg(coalesce(hex, hex(chr(65533))), '' ORDER BY place)) AS bytes
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY word
ORDER BY word
"""

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_BYTES_PER_QUERY = 2**17
_MEMO_BYTES, _MEMO_SLOTS = 2**24, 2**21
# Merging is quadratic in word length, so words longer than this are encoded in windows.
_WINDOW = 256


class Vocabulary(NamedTuple):
    """BPE lookup tables: `tokens` maps each `token` id to its `bytes`; `merges` maps (`token`, `next`) to `rank`."""

    tokens: pa.Table
    merges: pa.Table
    byte_ids: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a file of `<base64 bytes> <rank>` lines. Two tokens can merge if their concatenation is also a token."""
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    return Vocabulary(
        pa.table({"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}),
        pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T), ["token", "next", "rank"]
        ),
        np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for each row. Null text is treated as empty; there are no special tokens.

    Rows are encoded independently, regardless of `doc_id`. Other columns are ignored.
    """
    return _map_with_codec(
        _prepare_texts(docs), vocabulary, _encode_batches, "ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the `decoded` bytes of each row's `ids`.

    A null list is treated as empty. A null or unknown id decodes to U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return _map_with_codec(
        encoded.select(F.col("doc_id").cast("bigint"), ids),
        vocabulary,
        _decode_batches,
        "decoded binary",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and then decode in a single pass, returning `doc_id`, `ids` and `decoded`."""
    return _map_with_codec(
        _prepare_texts(docs),
        vocabulary,
        _round_trip_batches,
        "ids array<int>, decoded binary",
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def _map_with_codec(
    df: DataFrame, vocabulary: Vocabulary, work: Callable, schema: str
) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((tuple(vocabulary), {}))
    return df.mapInArrow(
        partial(_run_with_codec, shared, work), f"doc_id bigint, {schema}"
    )


def _run_with_codec(
    shared: Broadcast, work: Callable, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    # A worker reuses its copy of a broadcast value across tasks, so caches stored in it persist too.
    vocabulary, caches = shared.value
    with duckdb.connect(config={"threads": 1, "temp_directory": ""}) as connection:
        yield from work(_Codec(connection, Vocabulary(*vocabulary), caches), batches)


def _encode_batches(codec: _Codec, batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        )


def _decode_batches(codec: _Codec, batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.chunk_by_size(
            batch["ids"].value_lengths().to_numpy(), arrays.SLICE_BYTES // 2
        ):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "decoded": codec.decode(batch["ids"][chunk]),
                }
            )


def _round_trip_batches(
    codec: _Codec, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in _encode_batches(codec, batches):
        yield batch.append_column("decoded", codec.decode(batch["ids"]))


class _MemoCache:
    """Size-bounded memoization cache. It never evicts, since frequent keys are among the first seen."""

    def __init__(self, result_type: pa.DataType):
        self._keys = pa.array([b""])
        self._results = pa.nulls(1, result_type)
        self._entry_of_slot = np.zeros(_MEMO_SLOTS, np.int32)

    def apply(
        self, function: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Apply `function` to `keys`, computing only the distinct cache misses. Each key must be non-empty."""
        encoded_keys = keys.dictionary_encode()
        data, offsets = arrays.to_flat_bytes(encoded_keys.dictionary)
        slots = (
            arrays.hash_ranges(data, offsets[:-1], offsets[1:]) % _MEMO_SLOTS
        ).astype(np.intp)
        entries = self._entry_of_slot[slots]
        is_miss = pc.not_equal(
            self._keys.take(entries), encoded_keys.dictionary
        ).to_numpy(zero_copy_only=False)
        missing_keys = encoded_keys.dictionary.filter(is_miss)
        computed = function(missing_keys)
        results = _interleave(is_miss, self._results.take(entries[~is_miss]), computed)

        if self._keys.nbytes + self._results.nbytes < _MEMO_BYTES:
            is_free = entries[is_miss] == 0
            self._entry_of_slot[slots[is_miss][is_free]] = len(self._keys) + np.arange(
                is_free.sum()
            )
            self._keys = pa.concat_arrays([self._keys, missing_keys.filter(is_free)])
            self._results = pa.concat_arrays([self._results, computed.filter(is_free)])
        return results.take(encoded_keys.indices)


class _Codec:
    """Per-task BPE encoder and decoder backed by a DuckDB connection."""

    def __init__(
        self,
        connection: duckdb.DuckDBPyConnection,
        vocabulary: Vocabulary,
        caches: dict[str, _MemoCache],
    ):
        connection.from_arrow(vocabulary.tokens).select(
            "token, hex(bytes) AS hex"
        ).create("vocabulary")
        connection.from_arrow(vocabulary.merges).create("merges")
        token_bytes = dict(zip(*vocabulary.tokens.to_pydict().values()))
        self._connection = connection
        self._vocabulary = vocabulary
        self._lengths = {token: len(data) for token, data in token_bytes.items()}
        self._opens_word = np.array(
            [
                token_bytes.get(token, b"").startswith(b" ")
                for token in range(max(token_bytes) + 1)
            ]
        )
        self._pieces = caches.setdefault("pieces", _MemoCache(_TOKEN_IDS_TYPE))
        self._words = caches.setdefault("words", _MemoCache(_TOKEN_IDS_TYPE))
        self._spellings = caches.setdefault("spellings", _MemoCache(pa.binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as token ids, first splitting before each space that follows printable ASCII.

        The split is safe because `SPLIT_PATTERN` never matches or looks ahead across such a boundary.
        """
        data, offsets = arrays.to_flat_bytes(texts)
        previous = np.roll(data, 1)
        pieces, row_offsets = _split_rows(
            data, (data == 32) & (previous > 32) & (previous < 127), offsets
        )
        return _concat_lists(
            self._pieces.apply(self._encode_pieces, pieces), row_offsets
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        tokens = ids.flatten().fill_null(-1).to_numpy()
        offsets = arrays.sizes_to_offsets(ids.value_lengths().to_numpy())
        words, row_offsets = _split_rows(
            tokens, self._opens_word.take(tokens, mode="clip"), offsets
        )
        decoded = self._spellings.apply(
            lambda misses: _query_in_chunks(self._spell, misses, pa.binary()), words
        )
        data, word_offsets = arrays.to_flat_bytes(decoded)
        return arrays.from_flat_bytes(data, word_offsets[row_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        split = regex.compile(SPLIT_PATTERN).findall
        words, offsets = [], [0]
        for piece in pieces.cast(pa.string()).to_numpy(zero_copy_only=False):
            words += split(piece)
            offsets.append(len(words))
        return _concat_lists(
            self._words.apply(self._encode_words, pa.array(words, pa.binary())), offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. A word in the vocabulary maps directly to its token, even if merges would not produce it."""
        exact_matches = self._vocabulary.tokens["token"].take(
            pc.index_in(words, self._vocabulary.tokens["bytes"])
        )
        needs_merges = exact_matches.is_null().to_numpy()
        tokens, words = exact_matches.drop_null().combine_chunks(), words.filter(
            needs_merges
        )
        is_long = pc.binary_length(words).to_numpy() > _WINDOW
        long_ids = pa.array(
            [self._encode_long(word.as_py()) for word in words.filter(is_long)],
            _TOKEN_IDS_TYPE,
        )
        merged = _interleave(is_long, self._contract(words.filter(~is_long)), long_ids)
        return _interleave(
            needs_merges,
            arrays.make_list_array(np.ones(len(tokens), int), tokens),
            merged,
        )

    def _encode_long(self, word: bytes) -> list[int]:
        """Encode a long word in overlapping windows, splicing each onto the output at a common token.

        The result is exact: a sequence is a valid encoding if every adjacent pair occurs in a valid encoding.
        A window with no common token is re-encoded from a token boundary, backtracking further each time.
        """
        starts = range(0, len(word) - _WINDOW // 2, _WINDOW // 2)
        windows = list({word[start : start + _WINDOW] for start in starts})
        encoded = dict(zip(windows, self._contract(pa.array(windows)).to_pylist()))
        output: list[tuple[int, int]] = []
        for start in starts:
            stop, backtrack = start + _WINDOW, 1
            while True:
                window = word[start:stop]
                if window not in encoded:
                    encoded[window] = self._contract(pa.array([window]))[0].as_py()
                window_tokens = list(
                    zip(
                        accumulate(
                            map(self._lengths.get, encoded[window]), initial=start
                        ),
                        encoded[window],
                    )
                )
                overlap_idx = bisect_right(output, (start,))
                if common_tokens := (
                    window_tokens[:1]
                    if start == 0
                    else set(output[overlap_idx:]).intersection(window_tokens)
                ):
                    break
                start, backtrack = (
                    output[max(overlap_idx - backtrack, 0)][0],
                    2 * backtrack,
                )
            splice_point = min(common_tokens)
            output[bisect_right(output, splice_point[:1]) :] = window_tokens[
                window_tokens.index(splice_point) :
            ]
        return [token for _, token in output]

    def _contract(self, words: pa.Array) -> pa.Array:
        return _query_in_chunks(self._contract_together, words, _TOKEN_IDS_TYPE)

    def _contract_together(self, words: pa.Array) -> pa.Array:
        data, offsets = arrays.to_flat_bytes(words)
        word_idx, start = (
            column.astype(np.int32) for column in arrays.spread(np.diff(offsets))
        )
        token = self._vocabulary.byte_ids[data]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        byte_tokens = pa.table(
            {"word": word_idx, "start": start, "token": token, "next": next_token}
        )
        self._connection.register("letters", byte_tokens)
        tokens = self._connection.sql(MERGE_PAIRS_SQL).to_arrow_table()
        return arrays.make_list_array(
            np.bincount(tokens["word"].to_numpy()), tokens["token"].combine_chunks()
        )

    def _spell(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = arrays.to_flat_bytes(packed_ids)
        word_idx, position = (
            column.astype(np.int32) for column in arrays.spread(np.diff(offsets) // 4)
        )
        self._connection.register(
            "ids",
            pa.table(
                {"word": word_idx, "place": position, "token": data.view(np.int32)}
            ),
        )
        return (
            self._connection.sql(DECODE_TOKENS_SQL)
            .to_arrow_table()["bytes"]
            .combine_chunks()
        )


def _split_rows(
    values: np.ndarray, split_before: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split rows into pieces. Return the pieces as a binary array, and each row's offsets into it."""
    boundaries = np.append(split_before, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return arrays.from_flat_bytes(
        values, boundaries * values.itemsize
    ), np.searchsorted(boundaries, offsets)


def _interleave(is_second: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays that were split by the `is_second` mask back into their original order."""
    indices = (
        np.where(is_second, len(first) + np.cumsum(is_second), np.cumsum(~is_second))
        - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _concat_lists(lists: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    """Concatenate the lists between each pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _query_in_chunks(
    query: Callable[[pa.Array], pa.Array], words: pa.Array, result_type: pa.DataType
) -> pa.Array:
    chunks = arrays.chunk_by_size(pc.binary_length(words).to_numpy(), _BYTES_PER_QUERY)
    return pa.concat_arrays(
        [
            pa.array([], result_type),
            *(query(words[chunk]).cast(result_type) for chunk in chunks),
        ]
    )
