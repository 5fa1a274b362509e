"""Tests for the CLI commands, run in the order a scheduler would run them."""

import os
from pathlib import Path

import pytest

from feedloom.catalog import discover_all_queries
from feedloom.cli import main
from feedloom.entities import ENTITIES, PIN
from feedloom.operators.cleaning import union_entities
from feedloom.plans import sql
from feedloom.plans.incremental import CategoryCountsReport, LocationTable
from feedloom.plans.sync import SyncedTable
from feedloom.quality.sql import RAW_RECORD_VALIDATION
from feedloom.quality.validation import ValidatedRecordStore
from feedloom.reports.sql import TOP_CATEGORY_BY_COUNTRY
from feedloom.sources.dataset import read_source_tables, stream_records
from feedloom.sources.generations import GenerationStore
from feedloom.sources.landing import LandingZone
from feedloom.streaming.sql import STREAM_TOP_POSTERS_BY_CATEGORY
from feedloom.workspace import get_shared_folder, unique_name
from tests.samples import message, make_example_tables, write_folder
from tests.support import assert_matches_sql, assert_same_rows, landed


@pytest.fixture
def tables(spark, tmp_path):
    """Return the warehouse CLI arguments, using a relative path as users typically do."""
    return [
        "--warehouse",
        os.path.relpath(tmp_path / "tables"),
        "--table-prefix",
        f"{unique_name('cli')}_",
    ]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_all_queries())
    assert all(line.endswith(".") for line in lines)


def test_query(spark, data_folders, tmp_path):
    main(
        [
            "query",
            "top_category_by_country",
            "--data",
            data_folders["small"],
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"),
        TOP_CATEGORY_BY_COUNTRY,
        data_folders["small"],
    )


def test_extract_publish_and_ingest(spark, data_folders, tables, tmp_path):
    url = f"jdbc:derby:memory:{unique_name('source')};create=true"
    for entity, source_df in read_source_tables(spark, data_folders["small"]).items():
        source_df.write.jdbc(url, f"source_{entity.name}")
    (tmp_path / "connection").write_text(f"--url={url}\n--option=fetchsize=100\n")
    stream_args = ["--path", f"{tmp_path}/streams"]

    main(["extract", f"@{tmp_path}/connection", *tables])
    main(["publish", "streams", "--partition-by-key", *stream_args, *tables])
    main(
        [
            "stream",
            "ingest",
            "--enveloped",
            "--checkpoints",
            f"{tmp_path}/checkpoints",
            *stream_args,
            *tables,
        ]
    )

    ingested = union_entities(
        {
            entity: spark.read.parquet(f"{tmp_path}/tables/{entity.name}")
            for entity in ENTITIES
        }
    )
    assert_matches_sql(ingested, sql.STREAM_PATH_END_TO_END, data_folders["small"])
    main(["compact", "--table", f"{tmp_path}/compacted", *tables])
    assert (
        GenerationStore(spark, f"{tmp_path}/compacted").latest().count()
        == ingested.filter("entity = 'geo'").count()
    )
    with pytest.raises(SystemExit, match="arrived_at"):
        main(
            [
                "stream",
                "sessions",
                "--enveloped",
                "--checkpoints",
                f"{tmp_path}/checkpoints",
                *stream_args,
                *tables,
            ]
        )


@pytest.fixture
def extracted(spark, data_folders, tmp_path):
    for entity, source_df in read_source_tables(spark, data_folders["small"]).items():
        source_df.write.parquet(f"{tmp_path}/tables/source_{entity.name}")
    return f"{tmp_path}/tables"


def test_publish_land_and_refresh(spark, data_folders, extracted, tables, tmp_path):
    landing_args = ["--landing", f"{tmp_path}/landing"]
    main(["publish", "topics", "--path", f"{tmp_path}/outbox", *tables])
    for _ in range(2):
        main(["land", "--published", f"{tmp_path}/outbox", *landing_args])
    main(["refresh", *landing_args, *tables])

    report = spark.read.parquet(f"{tmp_path}/tables/top_posters_by_country")
    assert_matches_sql(report, sql.BATCH_PATH_END_TO_END, data_folders["small"])
    assert (
        LandingZone(spark, landing_args[1]).load(PIN).count()
        == spark.read.parquet(f"{extracted}/source_pin").count()
    )


def test_batch_and_stream_routes_end_to_end(
    spark, data_folders, extracted, tables, tmp_path
):
    stream_args = [
        "--path",
        f"{tmp_path}/streams",
        "--checkpoints",
        f"{tmp_path}/checkpoints",
    ]
    main(["batch-route", "--source", extracted, *tables])
    main(["stream-route", "--source", extracted, *stream_args, *tables])

    report = spark.read.parquet(f"{tmp_path}/tables/top_posters_by_country")
    assert_matches_sql(report, sql.BATCH_PATH_END_TO_END, data_folders["small"])
    ingested = union_entities(
        {
            entity: spark.read.parquet(f"{tmp_path}/tables/{entity.name}")
            for entity in ENTITIES
        }
    )
    assert_matches_sql(ingested, sql.STREAM_PATH_END_TO_END, data_folders["small"])


def test_command_cleans_up_intermediate_tables(spark, data_folders, tmp_path):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("feedloom/*"))
    main(
        [
            "query",
            "related_tags",
            "--data",
            data_folders["small"],
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert (
        set(shared_dir.glob("feedloom/*")) == paths_before
        and spark.read.parquet(f"{tmp_path}/out").count()
    )


def test_rejects_unsupported_table_format(spark, tables, tmp_path):
    with pytest.raises(SystemExit, match="--table-format"):
        main(
            [
                "stream",
                "upsert",
                "--table-format",
                "orc",
                "--checkpoints",
                f"{tmp_path}/checkpoints",
                *tables,
            ]
        )


def test_land_and_refresh(spark, tables, tmp_path):
    raw = make_example_tables()
    messages = [
        message(n, 0, entity.topic("site"), raw[f"raw_{entity.name}"])
        for n, entity in enumerate(ENTITIES)
    ]
    write_folder(tmp_path, {"topic_messages": messages})
    landing_args = ["--landing", f"{tmp_path}/landing", "--feed", "site"]

    main(["land", "--messages", f"{tmp_path}/topic_messages.parquet", *landing_args])
    main(["refresh", "--magnitudes", *landing_args, *tables])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/tables/top_country_by_followers"),
        [("B", 2_000_000)],
    )


@pytest.mark.parametrize(
    ("command", "result", "statement"),
    [
        (
            "validate --landing {landing}",
            lambda *args: ValidatedRecordStore(*args).problem_counts(),
            RAW_RECORD_VALIDATION,
        ),
        (
            "merge-locations --start-from {landing} --messages {data}/topic_messages.parquet --days-per-load 5",
            lambda *args: LocationTable(*args).read(),
            sql.INCREMENTAL_GEO_MERGE,
        ),
        (
            "update-counts --start-from {landing} --messages {data}/topic_messages.parquet --days-per-load 5",
            lambda *args: CategoryCountsReport(*args).read(),
            sql.INCREMENTAL_REPORT_UPDATE,
        ),
        (
            "sync-users --start-from {landing} --snapshot {data}/source_user.parquet",
            lambda *args: SyncedTable(*args).change_log(),
            sql.SOURCE_SNAPSHOT_SYNC,
        ),
    ],
    ids=["validate", "merge-locations", "update-counts", "sync-users"],
)
def test_jobs_persist_expected_tables(
    spark, data_folders, tmp_path, command, result, statement
):
    landing_zone = landed(spark, data_folders["small"], tmp_path / "landing")
    cli_args = [
        arg.format(landing=landing_zone.root, data=data_folders["small"])
        for arg in command.split()
    ]
    main([*cli_args, "--table", f"{tmp_path}/table"])
    assert_matches_sql(
        result(spark, f"{tmp_path}/table"), statement, data_folders["small"]
    )


def test_streaming_job_processes_captured_records(
    spark, data_folders, tables, tmp_path
):
    stream_records(spark, data_folders["small"], PIN).write.parquet(
        f"{tmp_path}/streams/{PIN.stream()}"
    )
    source_args = ["--format", "parquet", "--path", f"{tmp_path}/streams"]
    main(
        [
            "stream",
            "leaderboard",
            "--checkpoints",
            f"{tmp_path}/checkpoints",
            *source_args,
            *tables,
        ]
    )
    leaderboard = GenerationStore(spark, f"{tmp_path}/tables/leaderboard").latest()
    assert_matches_sql(
        leaderboard, STREAM_TOP_POSTERS_BY_CATEGORY, data_folders["small"]
    )
