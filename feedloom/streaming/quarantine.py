"""Validate payloads against their declared schema, and quarantine invalid ones instead of storing nulls."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from feedloom.entities import ENTITIES, TEXT, Entity
from feedloom.functions.times import parse_timestamp
from feedloom.functions.values import NULL_SENTINELS
from feedloom.functions.wire import decode_json_object, decode_utf8
from feedloom.operators.cleaning import decode_records, union_entities
from feedloom.sources.generations import GenerationStore
from feedloom.sources.streams import DELIVERY_COLUMNS
from feedloom.streaming.job import StreamJob, start_all_or_none


def with_rejection_reason(records: DataFrame, entity: Entity) -> DataFrame:
    """Decode records and add a `reason` column with the first failed check, or null for valid records.

    `not_object`: the payload is not a UTF-8 JSON object. `missing_required`: a required field is
    missing or invalid. `bad_value`: a numeric or timestamp field is present but cannot be parsed.
    """
    typed_fields = [
        name
        for name, data_type in entity.fields
        if data_type != TEXT and name != entity.key
    ]
    raw_values = decode_json_object(
        decode_utf8(F.col("data")),
        StructType([StructField(name, TEXT) for name in typed_fields]),
    )
    parse_failures = (
        F.isnull(name) & ~F.col(f"sent.{name}").isin(*NULL_SENTINELS)
        for name in typed_fields
    )
    reason = (
        F.when(F.isnull("sent"), "not_object")
        .when(reduce(or_, map(F.isnull, entity.required)), "missing_required")
        .when(reduce(or_, parse_failures), "bad_value")
    )
    return (
        decode_records(
            records.withColumn("sent", raw_values),
            entity,
            [*DELIVERY_COLUMNS, "data", "sent"],
        )
        .withColumns(
            {name: parse_timestamp(F.col(name)) for name in entity.time_columns}
        )
        .withColumn("reason", reason)
        .drop("sent")
    )


def start_screening(
    streams: Mapping[Entity, DataFrame], job: StreamJob
) -> list[StreamingQuery]:
    """Append decoded valid records to their entity's table, and quarantine invalid ones with their raw payload."""
    is_rejected = F.isnotnull("reason")

    def start_query(entity: Entity, records: DataFrame) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            _get_accepted_store(job, entity).commit(
                batch_id,
                batch_df.filter(~is_rejected).select(
                    *entity.columns, *DELIVERY_COLUMNS
                ),
            )
            _get_quarantine_store(job, entity).commit(
                batch_id,
                batch_df.filter(is_rejected).select(
                    *DELIVERY_COLUMNS, "reason", "data"
                ),
            )

        df = with_rejection_reason(records, entity).withColumn(
            "data", F.when(is_rejected, F.col("data"))
        )
        return job.each_batch(df, f"accepted_{entity.name}", write_batch, cache=True)

    return start_all_or_none(
        start_query(entity, records) for entity, records in streams.items()
    )


def read_accepted_records(job: StreamJob, entity: Entity) -> DataFrame:
    return _get_accepted_store(job, entity).all()


def quarantined(job: StreamJob) -> DataFrame:
    """Return the quarantined records from all three streams."""
    return union_entities(
        {entity: _get_quarantine_store(job, entity).all() for entity in ENTITIES}
    )


def _get_accepted_store(job: StreamJob, entity: Entity) -> GenerationStore:
    return job.generations(f"accepted_{entity.name}")


def _get_quarantine_store(job: StreamJob, entity: Entity) -> GenerationStore:
    return job.generations(f"quarantine/entity={entity.name}")
