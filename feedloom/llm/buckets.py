"""Hash-partition large numbers of small records without the overhead of one Spark row per record.

Some operators emit a record per word or per few bytes. As rows these would be several times the size
of the corpus, so a task packs all its records for one bucket into a single compressed block. Spark
shuffles the blocks like any other rows, and so also recovers them when an executor is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import arrays
from feedloom.llm.corpus import SaveFn
from feedloom.session import shuffle_partitions

PARCELS = "route int, size int, parcel binary"
ROW_LAYOUT = {"doc": "i8", "version": "i8"}
# Maximum number of keys that `find_hot_keys` broadcasts, at 16 bytes each.
MAX_FREQUENT_KEYS = 2**21

_LOT_BYTES = 2**25
_BUCKETS_PER_TASK = 32
_COUNTED_FROM = 4

# Columns of equal length.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Partitions records into `count` hash buckets. `layout` maps each column to its NumPy dtype.

    Buckets are assigned to `tasks` round-robin. Blocks would be tiny if every task wrote to millions of
    buckets, so above `fan_out` buckets, records are first shuffled by bucket range and then repacked.
    """

    layout: Mapping[str, str]
    count: int
    tasks: int
    fan_out: int = 4096

    def pack(
        self, chunks: Iterable[tuple[np.ndarray, Records]]
    ) -> Iterator[pa.RecordBatch]:
        """Bucket records by their 64-bit hashes and serialise them into `PARCELS` rows. Runs inside a task."""
        bucketed = (
            {**records, "bucket": (hashes >> 32) * self.count >> 32}
            for hashes, records in chunks
        )
        return self._parcels(bucketed, self._widths()[0])

    def apply(
        self,
        packed_df: DataFrame,
        func: Callable[[Iterator[Records]], arrays.Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle `packed_df` and apply `func` to each partition, passing it an iterator of complete buckets."""
        for width in self._widths()[1:]:
            by_range = packed_df.hint("rebalance", "route").sortWithinPartitions(
                "route"
            )
            packed_df = by_range.mapInArrow(partial(self._relayed, width), PARCELS)
        by_bucket = packed_df.repartitionById(self.tasks, "route").sortWithinPartitions(
            "route"
        )
        return by_bucket.mapInArrow(lambda batches: func(self._whole(batches)), schema)

    def _widths(self) -> list[int]:
        """Return the number of buckets per route for each shuffle stage."""
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _types(self) -> dict[str, np.dtype]:
        return {
            name: np.dtype(dtype)
            for name, dtype in {**self.layout, "bucket": "u4"}.items()
        }

    def _parcels(
        self, chunks: Iterable[Records], width: int
    ) -> Iterator[pa.RecordBatch]:
        codec, types = pa.Codec("zstd", 1), self._types()
        typed = (
            {
                name: chunk[name].astype(dtype, copy=False)
                for name, dtype in types.items()
            }
            for chunk in chunks
        )
        for batch in rebatch_records(typed):
            order = arrays.stable_argsort(batch["bucket"] // width).astype(np.intp)
            batch.update((name, column[order]) for name, column in batch.items())
            routes = batch["bucket"] // width
            starts, sizes = arrays.find_runs(routes)
            blocks = [
                codec.compress(
                    b"".join(
                        [column[start:stop].tobytes() for column in batch.values()]
                    ),
                    asbytes=True,
                )
                for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
            ]
            batch.clear()
            yield pa.record_batch(
                {
                    "route": routes[starts].astype("i4"),
                    "size": sizes.astype("i4"),
                    "parcel": blocks,
                }
            )

    def _opened(self, batches: arrays.Batches) -> Iterator[tuple[int, Records]]:
        codec, types = pa.Codec("zstd"), self._types()
        *offsets, record_bytes = accumulate(
            (dtype.itemsize for dtype in types.values()), initial=0
        )
        for batch in arrays.split_batches(batches, "parcel"):
            for route, size, block in zip(*batch.to_pydict().values()):
                raw = codec.decompress(block, size * record_bytes, asbytes=True)
                yield route, {
                    col: np.frombuffer(raw, types[col], size, size * pos)
                    for col, pos in zip(types, offsets)
                }

    def _relayed(self, width: int, batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        return self._parcels(map(itemgetter(1), self._opened(batches)), width)

    def _whole(self, batches: arrays.Batches) -> Iterator[Records]:
        for _, blocks in groupby(self._opened(batches), itemgetter(0)):
            yield concatenate([records for _, records in blocks])


def plan_buckets(
    spark: SparkSession, layout: Mapping[str, str], size: int, per_bucket: int
) -> Buckets:
    """Plan the fewest buckets for `size` bytes of text, at most `per_bucket` each, split evenly across tasks."""
    min_buckets = size // per_bucket + 1
    num_tasks = max(shuffle_partitions(spark), min_buckets // _BUCKETS_PER_TASK)
    return Buckets(layout, num_tasks * math.ceil(min_buckets / num_tasks), num_tasks)


def take(
    records: Records, rows: np.ndarray, columns: Iterable[str] | None = None
) -> Records:
    return {name: records[name][rows] for name in columns or records}


def concatenate(parts: list[Records]) -> Records:
    """Concatenate `parts`, emptying them column by column to avoid holding two full copies in memory."""
    return {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }


def rebatch_records(chunks: Iterable[Records]) -> Iterator[Records]:
    """Combine chunks into non-empty batches of about `_LOT_BYTES` bytes."""
    buffer, buffer_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffer_bytes += sum(column.nbytes for column in chunk.values())
        if buffer_bytes >= _LOT_BYTES:
            batch = concatenate(buffer)
            buffer = []
            buffer_bytes = 0
            yield batch
    if buffer_bytes:
        yield concatenate(buffer)


def extract_row_keys(batch: pa.RecordBatch, rows: np.ndarray) -> Records:
    return {name: batch[name].to_numpy()[rows] for name in ROW_LAYOUT}


def deduplicate_batches(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch by row key, so that a heavily duplicated row does not cause bucket skew."""
    for batch in batches:
        keys = [batch[name].to_numpy() for name in ROW_LAYOUT]
        order = np.lexsort(keys)
        starts, _ = arrays.find_runs(*(key[order] for key in keys))
        yield batch if len(starts) == len(batch) else batch.take(order[starts])


def partition_by_document(records: Records) -> tuple[np.ndarray, Records]:
    """Pair records with a hash of their row key, so that each document's records go to the same bucket."""
    return arrays.mix(records["doc"] ^ records["version"]), records


def find_hot_keys(
    texts: DataFrame,
    keys_of: Callable[[arrays.Batches], Iterable[np.ndarray]],
    save: SaveFn,
    min_count: int,
) -> Broadcast:
    """Broadcast the sorted 64-bit keys that would cause bucket skew, with a lower bound on each key's count.

    Hot keys only affect routing; operators return the same results whichever keys are listed.
    Tasks emit only the keys that repeat within a local batch, which keeps the shuffle small.
    `min_count` is doubled until no more than `MAX_FREQUENT_KEYS` keys reach it.
    """
    local_counts = texts.mapInArrow(
        partial(_count_repeated_keys, keys_of), "key bigint, count bigint"
    )
    counts = save(
        local_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )
    while (
        hot_keys := counts.filter(F.col("count") >= min_count)
    ).count() > MAX_FREQUENT_KEYS:
        min_count *= 2
    keys, occurrences = (
        column.to_numpy().astype(np.uint64) for column in hot_keys.toArrow()
    )
    order = np.argsort(keys)
    return texts.sparkSession.sparkContext.broadcast((keys[order], occurrences[order]))


def _count_repeated_keys(
    keys_of: Callable, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_records({"key": keys} for keys in keys_of(batches)):
        keys = batch["key"].view(np.int64)
        keys.sort()
        lag = _COUNTED_FROM - 1
        repeated_keys = keys[lag:][keys[lag:] == keys[:-lag]]
        starts, sizes = arrays.find_runs(repeated_keys)
        yield pa.record_batch({"key": repeated_keys[starts], "count": sizes + lag})
