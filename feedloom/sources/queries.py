"""Queries that publish, land or store the contents of a data directory and read back the output."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import ENTITIES, GEO, KEY, Entity
from feedloom.operators.cleaning import clean_geo
from feedloom.reports.standard import POST_YEARS
from feedloom.sources.dataset import (
    read_raw_records,
    read_source_tables,
    topic_messages,
)
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.landing import LandingZone
from feedloom.sources.streams import publish_to_streams
from feedloom.sources.tables import (
    YEAR_COLUMN,
    Warehouse,
    with_post_year,
    filter_year_partitions,
)
from feedloom.sources.topics import publish_to_topics
from feedloom.workspace import new_folder


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row to its topic, and return each message with its key, time and field count."""
    topics = Endpoint("text", new_folder(spark, "topics"))
    publish_to_topics(read_source_tables(spark, data_dir), topics)

    def read_messages(entity: Entity) -> DataFrame:
        record = F.from_json(
            "value", "records array<struct<value: map<string, string>>>"
        )["records"][0]["value"]
        messages = topics.named(entity.topic()).read(spark).withColumn("record", record)
        return messages.select(
            F.lit(entity.topic()).alias("topic"),
            *_build_message_summary_columns(entity, F.col("record")),
        )

    return reduce(DataFrame.unionByName, map(read_messages, ENTITIES))


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every source row to its stream, and return each message with its key, time and field count."""
    streams = Endpoint("text", new_folder(spark, "streams"))
    publish_to_streams(read_source_tables(spark, data_dir), streams)

    def read_messages(entity: Entity) -> DataFrame:
        envelope = F.from_json(
            "value", "StreamName string, Data map<string, string>, PartitionKey string"
        )
        messages = (
            streams.named(entity.stream()).read(spark).withColumn("envelope", envelope)
        )
        return messages.select(
            F.col("envelope.StreamName").alias("stream_name"),
            F.col("envelope.PartitionKey").alias("partition_key"),
            *_build_message_summary_columns(entity, F.col("envelope.Data")),
        )

    return reduce(DataFrame.unionByName, map(read_messages, ENTITIES))


def topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the pending topic messages and return the resulting lines."""
    zone = LandingZone(spark, new_folder(spark, "landing"))
    zone.land(topic_messages(spark, data_dir))
    return zone.lines()


def stored_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all cleaned locations, then read the 2018 to 2022 partitions by table name."""
    return filter_year_partitions(
        _store_locations(spark, data_dir).read(spark, GEO.name), *POST_YEARS
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all cleaned locations, then read the full table, including its year partition column."""
    return _store_locations(spark, data_dir).read(spark, GEO.name)


def _store_locations(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.fresh(spark, "cleaned")
    warehouse.replace(
        GEO.name,
        with_post_year(clean_geo(read_raw_records(spark, data_dir, GEO))),
        [YEAR_COLUMN],
    )
    return warehouse


def _build_message_summary_columns(entity: Entity, record: Column) -> list[Column]:
    wire_time = next(
        (record[name] for name in entity.time_columns), F.lit(None).cast("string")
    )
    return [
        record[entity.key].cast("bigint").alias(KEY),
        wire_time.alias("wire_time"),
        F.size(record).alias("field_count"),
        F.col("value").alias("message"),
    ]
