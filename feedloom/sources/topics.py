"""Topic messages: wrap source rows in the records envelope, and extract records from it."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from feedloom.entities import DEFAULT_FEED, ENTITIES, TEXT, Entity
from feedloom.functions.wire import decode_json_object, encode_json, to_wire_record
from feedloom.operators.cleaning import decode_records
from feedloom.session import run_concurrently
from feedloom.sources.endpoints import Endpoint

_ELEMENT_SCHEMA = StructType([StructField("value", TEXT)])

# Spark's JSON parser alters values that it returns as text: decimals round-trip through a double, and strings
# lose their quotes, so a string containing JSON looks like an object. Both are marked before parsing with a
# random token that no producer can predict, and the markers are stripped from the records afterwards.
_MARKER_TOKEN = uuid.uuid4().hex
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_OPEN_BRACE_PATTERN = r"\{|\\u007[bB]"
_UP_TO_JSON_STRING = rf'\G((?:[^"]++|"(?!{_OPEN_BRACE_PATTERN}){_STRING_TAIL_PATTERN})*+")((?={_OPEN_BRACE_PATTERN}){_STRING_TAIL_PATTERN})'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,\]}])"
_UP_TO_FRACTION = (
    rf'\G((?:[^"\d-]++|"{_STRING_TAIL_PATTERN}|-?\d++(?![.eE]))*+)({_NUMBER_PATTERN})'
)
_FRACTION_END_PATTERN = r"\d[.eE][+-]?\d++\s*+[,\]}]"


def build_topic_envelopes(df: DataFrame) -> DataFrame:
    """One `value` per row: the message `{"records": [{"value": <row>}]}`."""
    records = F.array(F.struct(to_wire_record(df.schema).alias("value")))
    return df.select(encode_json(F.struct(records.alias("records"))).alias("value"))


def publish_to_topics(
    sources: Mapping[Entity, DataFrame], destination: Endpoint, feed: str = DEFAULT_FEED
) -> None:
    """Publish every raw source row to its entity's topic at `destination`."""

    def publish(entity: Entity) -> None:
        destination.named(entity.topic(feed)).append(
            build_topic_envelopes(sources[entity])
        )

    run_concurrently(next(iter(sources.values())).sparkSession, publish, sources)


def read_published_messages(
    spark: SparkSession,
    topics: Endpoint,
    entities: Iterable[Entity] = ENTITIES,
    feed: str = DEFAULT_FEED,
) -> DataFrame:
    """Read the files written by `publish_to_topics`, adding broker-style metadata: id, topic and arrival time.

    A file is delivered as a unit, so its messages share one id, which is stable across reads.
    """

    def read_topic(topic: str) -> DataFrame:
        return (
            topics.named(topic)
            .read(spark)
            .select(
                F.xxhash64(F.lit(topic), "_metadata.file_name").alias("message_id"),
                F.lit(topic).alias("topic"),
                F.col("_metadata.file_modification_time").alias("arrived_at"),
                F.col("value").alias("body"),
            )
        )

    return reduce(
        DataFrame.union, (read_topic(entity.topic(feed)) for entity in entities)
    )


def with_records(messages: DataFrame, feed: str = DEFAULT_FEED) -> DataFrame:
    """Add `records`: the JSON text of each object at `records[].value` in a message's `body`.

    Numeric literals are preserved exactly. The array is empty or null if the body is malformed or the
    topic does not belong to the feed.
    """
    body = F.when(
        F.col("topic").isin([entity.topic(feed) for entity in ENTITIES]), F.col("body")
    )

    def extract_value(element: Column) -> Column:
        return F.when(
            element.startswith("{"), F.from_json(element, _ELEMENT_SCHEMA)["value"]
        )

    def strip_markers(record: Column) -> Column:
        for marker in (f'"<{_MARKER_TOKEN}', f'>{_MARKER_TOKEN}"', f"={_MARKER_TOKEN}"):
            record = F.replace(record, F.lit(marker))
        return record

    # An array of objects needs only one parse. Any other array falls back to parsing element by element.
    values = F.coalesce(
        decode_json_object(F.col("_marked"), _build_envelope_schema(_ELEMENT_SCHEMA))[
            "records"
        ]["value"],
        F.transform(
            decode_json_object(F.col("_marked"), _build_envelope_schema(TEXT))[
                "records"
            ],
            extract_value,
        ),
    )
    records = F.transform(
        F.filter(values, lambda value: value.startswith("{")), strip_markers
    )
    return (
        messages.withColumn("_marked", _marked(body))
        .withColumn("records", records)
        .drop("_marked")
    )


def explode_records(messages: DataFrame, feed: str = DEFAULT_FEED) -> DataFrame:
    """Return one row per record, with its JSON text in `record` and all message columns except the body."""
    # An inner explode would make Spark add a filter that parses every body a second time.
    exploded_df = with_records(messages, feed).withColumn(
        "record", F.explode_outer("records")
    )
    return exploded_df.filter(F.isnotnull("record")).drop("body", "records")


def decode_topic_records(
    messages: DataFrame,
    entity: Entity,
    keep_columns: Sequence[str] = (),
    fields: Sequence[str] | None = None,
    feed: str = DEFAULT_FEED,
) -> DataFrame:
    """Decode the records on an entity's topic into raw columns, retaining the message columns in `keep_columns`."""
    records = explode_records(
        messages.filter(F.col("topic") == entity.topic(feed)), feed
    )
    return decode_records(
        records, entity, keep_columns, payload="record", fields=fields
    )


def _marked(body: Column) -> Column:
    """Add markers to the floating-point literals and embedded JSON strings in `body`.

    Each replacement costs as much as parsing, so a cheap pre-check skips bodies that cannot need it.
    """
    floats_marked = F.regexp_replace(
        body, _UP_TO_FRACTION, f'$1"<{_MARKER_TOKEN}$2>{_MARKER_TOKEN}"'
    )
    marked_body = F.when(body.rlike(_FRACTION_END_PATTERN), floats_marked).otherwise(
        body
    )
    strings_marked = F.regexp_replace(
        marked_body, _UP_TO_JSON_STRING, f"$1={_MARKER_TOKEN}$2"
    )
    return F.when(
        body.contains('"{') | body.contains(r'"\u007'), strings_marked
    ).otherwise(marked_body)


def _build_envelope_schema(element_type: DataType) -> StructType:
    return StructType([StructField("records", ArrayType(element_type))])
