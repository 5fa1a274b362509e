"""Tests for batch job idempotency, independence from batch boundaries, and recovery from mid-run failures."""

from pathlib import Path

import pytest

from feedloom.entities import GEO, PIN, USER
from feedloom.operators.cleaning import clean_user
from feedloom.plans import sql
from feedloom.plans.daily import refresh_reports, build_report_overview
from feedloom.plans.incremental import CategoryCountsReport, LocationTable
from feedloom.plans.sync import SyncedTable
from feedloom.quality.validation import ValidatedRecordStore
from feedloom.reports import sql as report_sql
from feedloom.reports.standard import STANDARD_REPORTS
from feedloom.sources.dataset import (
    MESSAGE_SCHEMA,
    read_raw_records,
    read_raw_tables,
    source_rows,
    topic_messages,
)
from feedloom.sources.generations import GenerationStore
from feedloom.sources.tables import Warehouse
from tests.samples import (
    EXPECTED_EXAMPLE_REPORTS,
    message,
    make_example_tables,
    write_folder,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    landed,
    collect_rows,
    stopped_at,
)


@pytest.fixture
def awkward(data_folders):
    return data_folders["awkward"]


def test_daily_job_reports_match_standalone_queries(spark, awkward, tmp_path):
    warehouse = Warehouse.fresh(spark, "reports")
    refresh_reports(landed(spark, awkward, tmp_path), warehouse)
    for report in STANDARD_REPORTS:
        assert_matches_sql(
            warehouse.read(spark, report), getattr(report_sql, report.upper()), awkward
        )


def test_daily_job_retry_overwrites_partial_output(spark, awkward, tmp_path):
    warehouse = Warehouse.fresh(spark, "reports")
    with stopped_at(Warehouse, "replace", call=4):
        refresh_reports(landed(spark, awkward, tmp_path / "yesterday"), warehouse)
    refresh_reports(
        landed(
            spark, write_folder(tmp_path, make_example_tables()), tmp_path / "today"
        ),
        warehouse,
    )

    for report, expected in EXPECTED_EXAMPLE_REPORTS.items():
        assert_same_rows(warehouse.read_location(spark, report), expected)
    assert build_report_overview(spark, warehouse).count() == sum(
        map(len, EXPECTED_EXAMPLE_REPORTS.values())
    )


@pytest.fixture
def odd_sources(tmp_path):
    """Write 22 synthetic source rows covering null keys, null and empty strings, sentinels and duplicates."""
    pins = [
        (1, "ann", "2k"),
        (1, "ann", "2k"),
        (1, None, "2000"),
        (1, "bo", "7"),
        (2, "", "5"),
        (3, "cy", None),
    ]
    pins += [(4, "no user", "9k"), (None, "no key", "9k")]
    locations = [
        (1, "A"),
        (1, "A"),
        (1, ""),
        (2, None),
        (2, "User Info Error"),
        (3, "B"),
        (4, "A"),
        (None, "A"),
    ]
    tables = {
        "source_pin": [
            dict(zip(("index", "poster_name", "follower_count"), pin)) for pin in pins
        ],
        "source_geo": [{"ind": key, "country": country} for key, country in locations],
        "source_user": [{"ind": key} for key in (1, 1, 2, 3, 5, None)],
    }
    return write_folder(tmp_path, tables)


def test_daily_location_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward, tmp_path
):
    table = LocationTable(spark, f"{tmp_path}/locations")
    messages = topic_messages(spark, awkward)
    table.create(read_raw_records(spark, awkward, GEO))
    with stopped_at(LocationTable, "_insert_absent", call=3):
        table.merge(messages)
    table.merge(messages)
    table.create(read_raw_records(spark, awkward, GEO))
    table.merge(messages, days_per_load=100)
    assert_matches_sql(table.read(), sql.INCREMENTAL_GEO_MERGE, awkward)


def test_merge_writes_only_year_partitions_with_new_rows(spark, tmp_path):
    table = LocationTable(spark, f"{tmp_path}/locations")
    table.create(
        read_raw_records(spark, write_folder(tmp_path, make_example_tables()), GEO)
    )
    files_before = set(Path(table.path).glob("*/*.parquet"))

    duplicate, late = (
        {"ind": 1, "country": "A", "timestamp": ts}
        for ts in ("2018-01-01", "2020-02-02")
    )
    table.merge(
        spark.createDataFrame(
            [message(1, 0, "feed.geo", [duplicate, late])], MESSAGE_SCHEMA
        )
    )
    assert {
        path.parent.name
        for path in files_before ^ set(Path(table.path).glob("*/*.parquet"))
    } == {"post_year=2020"}


def test_incremental_report_is_independent_of_batch_boundaries_and_failures(
    spark, awkward, tmp_path
):
    report = CategoryCountsReport(spark, str(tmp_path), compact_every=2)
    messages = topic_messages(spark, awkward)
    report.create(
        read_raw_records(spark, awkward, PIN), read_raw_records(spark, awkward, GEO)
    )
    report.update(messages.filter("message_id < 30"))
    for failing_call in (1, 2):
        with stopped_at(GenerationStore, "publish", call=failing_call):
            report.update(messages)
    report.update(messages, days_per_load=2)
    report.update(messages)
    assert_matches_sql(report.read(), sql.INCREMENTAL_REPORT_UPDATE, awkward)


@pytest.mark.parametrize(
    ("later_id", "minute"),
    [(6, 0), (4, -1)],
    ids=["at the same time", "stamped earlier"],
)
def test_late_arriving_message_is_counted_exactly_once(
    spark, tmp_path, later_id, minute
):
    report = CategoryCountsReport(spark, f"{tmp_path}/report")
    empty_tables = read_raw_tables(spark, write_folder(tmp_path, {}))
    report.create(empty_tables[PIN], empty_tables[GEO])
    messages = [message(5, 0, "feed.pin", [{"index": 1, "category": "art"}])]
    messages.append(message(later_id, minute, "feed.geo", [{"ind": 1}]))
    for batch in (messages[:1], messages, messages):
        report.update(spark.createDataFrame(batch, MESSAGE_SCHEMA))
    assert collect_rows(report.read()) == [(None, "art", 1, 1)]


@pytest.mark.parametrize("before_commit_of", [1, 2], ids=["the table", "the log"])
def test_sync_retry_matches_snapshot_and_logs_changes_once(
    spark, awkward, tmp_path, before_commit_of
):
    table = SyncedTable(spark, str(tmp_path))
    snapshot = clean_user(source_rows(spark, awkward, USER))
    table.create(clean_user(read_raw_records(spark, awkward, USER)))
    with stopped_at(GenerationStore, "publish", call=before_commit_of):
        table.sync(snapshot)
    table.sync(snapshot)

    assert table.sync(snapshot).isEmpty()
    assert_same_rows(table.read(), snapshot.distinct())
    assert_matches_sql(table.change_log(), sql.SOURCE_SNAPSHOT_SYNC, awkward)


def test_validation_passes_or_quarantines_every_row_unchanged(spark, awkward, tmp_path):
    store = ValidatedRecordStore(spark, str(tmp_path))
    raw_tables = read_raw_tables(spark, awkward)
    store.screen(raw_tables)
    store.screen(raw_tables)
    for entity, raw_df in raw_tables.items():
        passed, quarantined = collect_rows(store.passed(entity)), collect_rows(
            store.quarantined(entity)
        )
        assert passed and quarantined and all(row[-1] for row in quarantined)
        assert_same_rows(passed + [row[:-1] for row in quarantined], raw_df)
