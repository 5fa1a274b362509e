"""Entry points that run each data quality check on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.entities import ENTITIES
from feedloom.operators.cleaning import clean, decode_records
from feedloom.quality import audits, profile
from feedloom.quality.validation import ValidatedRecordStore
from feedloom.sources.dataset import (
    read_raw_tables,
    read_source_tables,
    stream_records,
    topic_messages,
)
from feedloom.workspace import new_folder


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, sentinels, empty strings, distinct values and maximum string length for every raw column."""
    return profile.profile_columns(read_raw_tables(spark, data_dir))


def topic_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in each topic, and whether each field is declared."""
    return profile.detect_schema_drift(topic_messages(spark, data_dir))


def raw_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw rows and count the validation errors per post."""
    store = ValidatedRecordStore(spark, new_folder(spark, "screening"))
    store.screen(read_raw_tables(spark, data_dir))
    return store.problem_counts()


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many unmatched posts the joins drop, and the fan-out caused by replayed records."""
    return audits.audit_join_fanout(read_raw_tables(spark, data_dir))


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys with conflicting raw rows, and the columns that differ."""
    return audits.find_conflicting_keys(read_raw_tables(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the source database with the landing zone to find missing, duplicated or deleted posts."""
    return audits.reconcile_delivery(
        read_source_tables(spark, data_dir), read_raw_tables(spark, data_dir)
    )


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether posts ingested by both the batch and streaming paths have the same cleaned values."""
    batch_tables = {
        entity: clean(raw_df, entity)
        for entity, raw_df in read_raw_tables(spark, data_dir).items()
    }
    stream_tables = {
        entity: clean(
            decode_records(stream_records(spark, data_dir, entity), entity), entity
        )
        for entity in ENTITIES
    }
    return audits.check_batch_stream_parity(batch_tables, stream_tables)


def stream_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival gaps between streamed pins and their geo and user records, and the match rate per tolerance."""
    arrivals = {
        entity: decode_records(
            stream_records(spark, data_dir, entity),
            entity,
            ["arrived_at"],
            fields=[entity.key],
        )
        for entity in ENTITIES
    }
    return audits.compute_arrival_gaps(arrivals)
