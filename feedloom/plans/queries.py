"""Run each job end to end against a data directory. Tables are written to a new path in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.entities import GEO, PIN, USER
from feedloom.operators.cleaning import clean_user
from feedloom.plans.incremental import CategoryCountsReport, LocationTable
from feedloom.plans.sync import SyncedTable
from feedloom.sources.dataset import (
    read_raw_records,
    source_rows,
    read_source_tables,
    topic_messages,
)
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.tables import Warehouse
from feedloom.streaming.ingest import read_ingested_rows
from feedloom.streaming.job import StreamJob
from feedloom.workspace import new_folder

# A data directory contains a backlog of messages, which is processed several days at a time.
BACKLOG_DAYS_PER_LOAD = 3


def incremental_geo_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the location table from raw records, merge in the topic messages and return the result."""
    table = LocationTable(spark, new_folder(spark, "locations"))
    table.create(read_raw_records(spark, data_dir, GEO))
    table.merge(topic_messages(spark, data_dir), BACKLOG_DAYS_PER_LOAD)
    return table.read()


def incremental_report_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country and category counts, started from the landed records and updated from the topics."""
    report = CategoryCountsReport(spark, new_folder(spark, "category_counts"))
    report.create(
        read_raw_records(spark, data_dir, PIN), read_raw_records(spark, data_dir, GEO)
    )
    report.update(topic_messages(spark, data_dir), BACKLOG_DAYS_PER_LOAD)
    return report.read()


def source_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the landed users with the source database snapshot and return the changes."""
    table = SyncedTable(spark, new_folder(spark, "users"))
    table.create(clean_user(read_raw_records(spark, data_dir, USER)))
    return table.sync(clean_user(source_rows(spark, data_dir, USER)))
