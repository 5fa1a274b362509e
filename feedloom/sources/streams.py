"""Stream messages: wrap source rows in the stream envelope, and read streams as payload records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import DEFAULT_FEED, Entity
from feedloom.functions.wire import encode_json, to_wire_record
from feedloom.session import run_concurrently
from feedloom.sources.endpoints import Endpoint

# Delivery metadata that accompanies each record's payload.
DELIVERY_COLUMNS = ("sequence_number", "arrived_at")

# Maps the column names of Spark's Kafka and text sources to record column names.
BUILT_IN_COLUMNS = {"value": "data", "timestamp": "arrived_at"}
# The partition key column that a sink uses to route records to shards, for formats that have one.
KEY_COLUMNS = {"kafka": "key"}


def stream_envelopes(
    df: DataFrame,
    entity: Entity,
    partition_key: str | None = None,
    feed: str = DEFAULT_FEED,
) -> DataFrame:
    """Return each row's partition `key` and a `value` envelope of `StreamName`, `Data` (the row) and `PartitionKey`.

    The default key is constant per stream, which preserves order but routes every record to one shard.
    For high volumes, set `partition_key` to a column such as the post key; nulls fall back to the constant.
    """
    key = F.lit(f"{entity.name}-partition")
    if partition_key:
        key = F.coalesce(F.col(partition_key).cast("string"), key)
    envelope = F.struct(
        F.lit(entity.stream(feed)).alias("StreamName"),
        to_wire_record(df.schema).alias("Data"),
        key.alias("PartitionKey"),
    )
    return df.select(key.alias("key"), encode_json(envelope).alias("value"))


def publish_to_streams(
    sources: Mapping[Entity, DataFrame],
    destination: Endpoint,
    partition_keys: Mapping[Entity, str] | None = None,
    feed: str = DEFAULT_FEED,
    key_column: str | None = None,
) -> None:
    """Publish every raw source row to its entity's stream at `destination`.

    The sink gets the partition key in `key_column`, which defaults to its format's entry in `KEY_COLUMNS`.
    """
    key_column = key_column or KEY_COLUMNS.get(destination.format)
    routing_columns = [F.col("key").alias(key_column)] if key_column else []

    def publish(entity: Entity) -> None:
        messages = stream_envelopes(
            sources[entity], entity, (partition_keys or {}).get(entity), feed
        )
        destination.named(entity.stream(feed)).append(
            messages.select(*routing_columns, "value")
        )

    run_concurrently(next(iter(sources.values())).sparkSession, publish, sources)


def read_records(
    spark: SparkSession,
    source: Endpoint,
    enveloped: bool = False,
    column_mapping: Mapping[str, str] = BUILT_IN_COLUMNS,
) -> DataFrame:
    """Read a stream with the payload in `data`, plus `sequence_number` and `arrived_at` if the source has them.

    File and Kafka streams start at their earliest record. For other connectors, set the starting position
    in the options and supply a `column_mapping`. Set `enveloped` for sources that hold full message
    envelopes because no gateway has unwrapped them.
    """
    default_options = (
        {"startingOffsets": "earliest"} if source.format == "kafka" else {}
    )
    records = replace(
        source, options={**default_options, **source.options}
    ).read_stream(spark)
    if {"partition", "offset", "timestamp"} <= set(
        records.columns
    ) and "sequence_number" not in records.columns:
        records = records.withColumn("sequence_number", _global_sequence_number())
    renames = {
        old: new for old, new in column_mapping.items() if new not in records.columns
    }
    records = records.withColumnsRenamed(renames)
    if enveloped:
        return records.withColumn(
            "data",
            F.get_json_object(F.col("data").cast("string"), "$.Data").cast("binary"),
        )
    return records


def _global_sequence_number() -> Column:
    """Build a sequence number that is unique and ordered across a topic; offsets are only so per partition."""
    digits = F.format_string(
        "%d%05d%019d", F.unix_millis("timestamp"), "partition", "offset"
    )
    return digits.cast("decimal(38, 0)")
