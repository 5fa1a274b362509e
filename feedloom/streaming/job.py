"""Shared streaming job infrastructure: checkpoints, triggers, state store settings and arrival-time watermarks."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom import files
from feedloom.session import is_local, overridden, shuffle_partitions
from feedloom.sources.generations import GenerationStore
from feedloom.sources.tables import Warehouse
from feedloom.workspace import unique_name

BatchWriter = Callable[[DataFrame, int], None]

END_OF_STREAM = datetime(9999, 1, 1, tzinfo=UTC)

_ARRIVALS = "arrivals"
_QUERY_START_LOCK = threading.Lock()
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Defaults that apply unless the session overrides them.
_STATE_SETTINGS = {
    # Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
    _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a high-volume poster's records into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class LateRecordsError(RuntimeError):
    """Raised when a source delivers records after the watermark has finalized the results they belong to."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's table and checkpoint locations and runtime settings.

    With a trigger `interval` such as `"30 seconds"` it runs until stopped; otherwise it processes the
    available data and terminates. `disorder` is the watermark delay on arrival time; records later than
    that make `wait_for` fail. `state_partitions` is fixed by a job's first run and defaults to the
    shuffle partition count. A run retains the last `kept_versions` of the report versions it wrote.
    """

    spark: SparkSession
    warehouse: Warehouse
    checkpoints: str
    interval: str | None = None
    disorder: str = "10 minutes"
    state_partitions: int | None = None
    kept_versions: int = 100

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **settings) -> StreamJob:
        """Create a job with no prior state, in a new location under the shared directory."""
        warehouse = Warehouse.fresh(spark, label)
        return cls(spark, warehouse, warehouse.location("checkpoints"), **settings)

    def append(
        self, stream_df: DataFrame, table: str, waits_for_clock: bool = True
    ) -> StreamingQuery:
        """Append a stream to a catalog table with exactly-once semantics.

        Disable `waits_for_clock` if no output waits on the watermark. This skips the no-data micro-batch
        after each watermark advance, and expired state is evicted when the next records arrive.
        """
        location = files.qualify_path(self.spark, self.warehouse.location(table))
        files.make_directory(self.spark, location)
        writer = self._writer(stream_df, table).options(
            **self.warehouse.options, path=location
        )
        with self._starting(waits_for_clock):
            return writer.toTable(self.warehouse.name(table), self.warehouse.format)

    def append_batches(
        self,
        stream_df: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        cache: bool = False,
    ) -> StreamingQuery:
        """Apply `transform` to each micro-batch and append the result to `generations(name).all()`."""
        store = self.generations(name)
        write_batch = _make_idempotent_writer(
            store,
            lambda batch_df, batch_id: store.commit(batch_id, transform(batch_df)),
        )
        return self.each_batch(stream_df, name, write_batch, cache)

    def keep_report(
        self,
        stream_df: DataFrame,
        name: str,
        combine: Callable[[DataFrame], DataFrame],
        tuning: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Incrementally maintain `generations(name).latest()` as the result of `combine` over all rows so far."""
        store = self.generations(name)
        write_batch = _make_idempotent_writer(
            store, lambda batch_df, batch_id: store.fold(batch_id, batch_df, combine)
        )
        return self.each_batch(stream_df, name, write_batch, tuning=tuning)

    def each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        write_batch: BatchWriter,
        cache: bool = False,
        tuning: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch and its id to `write_batch`, which writes the table `name`.

        The last batch may be replayed after a restart. Set `cache` if `write_batch` reads its batch more than once.
        `tuning` holds RocksDB state store settings for this query. Session settings take precedence.
        """

        def write_cached(batch_df: DataFrame, batch_id: int) -> None:
            try:
                write_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        with self._starting(tuning=tuning):
            return (
                self._writer(stream_df, name)
                .foreachBatch(write_cached if cache else write_batch)
                .start()
            )

    def table(self, name: str) -> DataFrame:
        """Read a table written by `append`."""
        return self.warehouse.read(self.spark, name)

    def generations(self, name: str) -> GenerationStore:
        """Return a store for `each_batch` output, with one generation per micro-batch."""
        if (self.warehouse.format, dict(self.warehouse.options)) != ("parquet", {}):
            raise ValueError(
                f"{name} is kept as numbered Parquet folders, and takes no other format or options"
            )
        return GenerationStore(
            self.spark, self.warehouse.location(name), self.kept_versions
        )

    def clocked(self, records: DataFrame) -> DataFrame:
        """Add an arrival-time watermark to `records` that heartbeats also advance.

        A heartbeat has no payload, so it is filtered out wherever malformed records are.
        """
        files.make_directory(self.spark, self._heartbeats)
        heartbeats = self.spark.readStream.schema("arrived_at timestamp").parquet(
            self._heartbeats
        )
        observed_df = records.observe(
            unique_name(_ARRIVALS), F.min(F.unix_millis("arrived_at")).alias("earliest")
        )
        return observed_df.unionByName(
            heartbeats, allowMissingColumns=True
        ).withWatermark("arrived_at", self.disorder)

    def heartbeat(self, timestamp: datetime) -> None:
        """Signal that the job's next micro-batch contains the last records that arrived before `timestamp`.

        An idle stream does not emit its final windows, sessions and alerts until the watermark
        advances. `END_OF_STREAM` flushes all of them and is irreversible.
        """
        heartbeat_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(timestamp).alias("arrived_at")
        )
        heartbeat_df.write.parquet(self._heartbeats, "append")

    @property
    def _heartbeats(self) -> str:
        return f"{self.checkpoints}/heartbeats"

    def _writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        checkpoint_path = f"{self.checkpoints}/{name}"
        _validate_table_and_checkpoint(
            self.spark, self.warehouse.location(name), checkpoint_path
        )
        writer = stream_df.writeStream.outputMode("append").option(
            "checkpointLocation", checkpoint_path
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    @contextmanager
    def _starting(
        self, waits_for_clock: bool = True, tuning: Mapping[str, str] | None = None
    ) -> Iterator[None]:
        """Override session settings only during query startup, which is when the query copies them."""
        with _QUERY_START_LOCK:
            num_partitions = shuffle_partitions(self.spark)
            if is_local(self.spark):
                num_partitions = min(
                    num_partitions, self.spark.sparkContext.defaultParallelism
                )
            settings = {
                name: self.spark.conf.get(name, value)
                for name, value in _STATE_SETTINGS.items()
            }
            if tuning and settings[_STATE_STORE_PROVIDER_KEY] == _ROCKSDB_PROVIDER:
                settings |= {
                    name: self.spark.conf.get(name, value)
                    for name, value in tuning.items()
                }
            settings["spark.sql.shuffle.partitions"] = str(
                self.state_partitions or num_partitions
            )
            settings["spark.sql.streaming.noDataMicroBatches.enabled"] = str(
                waits_for_clock
            ).lower()
            with overridden(self.spark, settings):
                yield


def start_all_or_none(
    pending_queries: Iterable[StreamingQuery],
) -> list[StreamingQuery]:
    """Collect the queries that a generator starts. If one fails to start, stop those already started."""
    with ExitStack() as cleanup:
        started_queries = []
        for query in pending_queries:
            cleanup.callback(query.stop)
            started_queries.append(query)
        cleanup.pop_all()
    return started_queries


def wait_for(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails or receives late records, stop them all and raise the error."""
    try:
        active_queries, last_checked = list(queries), {}
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            for query in queries:
                progress = query.lastProgress
                if (
                    progress
                    and "watermark" in progress.eventTime
                    and last_checked.get(query.runId) != progress.timestamp
                ):
                    last_checked[query.runId] = progress.timestamp
                    _raise_on_late_records(query)
    finally:
        for query in queries:
            query.stop()


def _raise_on_late_records(query: StreamingQuery) -> None:
    """Raise on records behind the watermark, which Spark drops silently, leaving the results incomplete."""
    for progress in query.recentProgress:
        earliest_millis = [
            metrics.earliest
            for name, metrics in progress.observedMetrics.items()
            if name.startswith(_ARRIVALS)
        ]
        for arrival in (
            datetime.fromtimestamp(millis / 1000, UTC)
            for millis in earliest_millis
            if millis is not None
        ):
            if arrival <= (
                watermark := datetime.fromisoformat(progress.eventTime["watermark"])
            ):
                raise LateRecordsError(
                    f"batch {progress.batchId} has records from {arrival} on, but results up to {watermark} were closed "
                    f"and may lack them; run the job anew with at least {watermark - arrival} more disorder"
                )


def _validate_table_and_checkpoint(
    spark: SparkSession, table_path: str, checkpoint_path: str
) -> None:
    """Raise if a table has data but no checkpoint, or vice versa. Either would silently skip records."""
    data_paths = files.glob_paths(spark, f"{table_path}/[^_.]*")
    if data_paths and not files.glob_paths(spark, f"{checkpoint_path}/offsets/[0-9]*"):
        raise RuntimeError(
            f"{table_path} already has rows, but the checkpoint {checkpoint_path} knows nothing of them"
        )
    if not files.glob_paths(spark, f"{table_path}/*") and files.glob_paths(
        spark, f"{checkpoint_path}/commits/[0-9]*"
    ):
        raise RuntimeError(
            f"the checkpoint {checkpoint_path} has seen records, but {table_path} is empty"
        )


def _make_idempotent_writer(
    store: GenerationStore, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap `write_batch` to skip batches already in `store`. They are still evaluated so Spark commits their state."""

    def write_once(batch_df: DataFrame, batch_id: int) -> None:
        if store.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_once
