"""Streaming ingestion: decode each record, clean it and append it to its entity's table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import ENTITIES, PIN, Entity
from feedloom.operators.cleaning import (
    clean,
    decode_records,
    nullify_sentinels,
    union_entities,
    with_common_key,
)
from feedloom.streaming.job import StreamJob, start_all_or_none


def cleaned(
    records: DataFrame, entity: Entity, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode and clean each record. A malformed payload becomes a row of nulls. Streamed pins keep `downloaded`."""
    return clean(
        decode_records(records, entity, keep_columns),
        entity,
        ["downloaded", *keep_columns] if entity == PIN else keep_columns,
    )


def extract_fields(
    records: DataFrame,
    entity: Entity,
    fields: Sequence[str],
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Decode only `fields` and replace sentinel values with null. The parser skips the rest of the payload."""
    return with_common_key(
        nullify_sentinels(decode_records(records, entity, keep_columns, fields=fields)),
        entity,
    )


def start_ingest(
    streams: Mapping[Entity, DataFrame], job: StreamJob
) -> list[StreamingQuery]:
    """Ingest the streams concurrently, each into the table named after its entity.

    Each table has its own checkpoint. Late, duplicate and malformed records are all appended.
    """
    return start_all_or_none(
        job.append(cleaned(records, entity), entity.name)
        for entity, records in streams.items()
    )


def read_ingested_rows(job: StreamJob) -> DataFrame:
    """Return the union of the three entity tables."""
    return union_entities({entity: job.table(entity.name) for entity in ENTITIES})
