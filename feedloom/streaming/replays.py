"""Handle redelivered records by deduplicating (keep the first) or upserting (keep the latest)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import KEY, PIN
from feedloom.functions.hashes import digest
from feedloom.operators.joins import drop_null_keys
from feedloom.sources.streams import DELIVERY_COLUMNS
from feedloom.streaming.ingest import cleaned
from feedloom.streaming.job import StreamJob

DISTINCT_PINS = "distinct_pins"
_SNAPSHOTS = "latest_pins/snapshots"
_CHANGES = "latest_pins/changes"


def deduplicate_stream(
    df: DataFrame, key_columns: Sequence[str], salt_buckets: int = 64
) -> DataFrame:
    """Keep the first row of a stream for each value of `key_columns`, however late the duplicates arrive.

    Streaming deduplication has no partial aggregation, so all duplicates of a hot key would go to one
    task. Rows are first deduplicated within `salt_buckets` groups, salted by `sequence_number`. Setting
    `salt_buckets` to 1 skips that stage and halves the state.
    """
    if salt_buckets > 1:
        salted = df.withColumn("_salt", F.pmod(F.hash("sequence_number"), salt_buckets))
        df = salted.dropDuplicates([*key_columns, "_salt"]).drop("_salt")
    return df.drop("sequence_number").dropDuplicates(list(key_columns))


def start_dedupe(pins: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append each distinct cleaned pin once. The state store holds a digest per pin, not its text."""
    df = drop_null_keys(cleaned(pins, PIN, ["sequence_number"]))
    with_digest = df.withColumn("digest", digest(*df.columns[:-1]))
    return job.append(
        deduplicate_stream(with_digest, ["digest"]).drop("digest"), DISTINCT_PINS
    )


def start_upsert(
    pins: DataFrame, job: StreamJob, snapshot_every: int = 100
) -> StreamingQuery:
    """Upsert one row per pin, holding the record with the highest sequence number and the delivery count.

    To avoid rewriting the full table on every batch, each batch writes only its changed keys. Every
    `snapshot_every` batches, those changes are compacted into a new snapshot.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = batch_df.withColumn("delivery_count", F.lit(1).cast("bigint"))
        if batch_id % snapshot_every:
            job.generations(_CHANGES).commit(batch_id, _get_latest_records(deliveries))
        else:
            merged = (
                deliveries.unionByName(_read_snapshot_with_changes(job)[0])
                if batch_id
                else deliveries
            )
            job.generations(_SNAPSHOTS).commit(batch_id, _get_latest_records(merged))

    return job.each_batch(
        drop_null_keys(cleaned(pins, PIN, DELIVERY_COLUMNS)), "latest_pins", write_batch
    )


def latest_pins(job: StreamJob) -> DataFrame:
    """Return the current contents of the table maintained by `start_upsert`."""
    df, is_compacted = _read_snapshot_with_changes(job)
    return df if is_compacted else _get_latest_records(df)


def _read_snapshot_with_changes(job: StreamJob) -> tuple[DataFrame, bool]:
    """Return the latest snapshot unioned with later changes, and whether it is already compacted to one row per key."""
    snapshots = job.generations(_SNAPSHOTS)
    changes = job.generations(_CHANGES)
    latest_snapshot_ids = snapshots.numbers()[-1:]
    snapshot_df = snapshots.read(*latest_snapshot_ids)
    change_ids = [
        batch_id for batch_id in changes.numbers() if batch_id > latest_snapshot_ids[0]
    ]
    return (
        (snapshot_df.unionByName(changes.read(*change_ids)), False)
        if change_ids
        else (snapshot_df, True)
    )


def _get_latest_records(df: DataFrame) -> DataFrame:
    record = F.struct(
        *(name for name in df.columns if name not in (KEY, "delivery_count"))
    )
    latest = df.groupBy(KEY).agg(
        F.max_by(record, "sequence_number").alias("record"),
        F.sum("delivery_count").alias("delivery_count"),
    )
    return latest.select(KEY, "record.*", "delivery_count")
