"""Tests for streaming jobs that receive records in batches and are stopped or killed between them."""

from dataclasses import replace
from datetime import timedelta
from glob import glob
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from feedloom import files
from feedloom.entities import ENTITIES, GEO, PIN, USER
from feedloom.operators.cleaning import clean_pin
from feedloom.quality.queries import stream_arrival_gaps
from feedloom.session import overridden
from feedloom.sources import dataset
from feedloom.sources.dataset import STREAM_RECORD_SCHEMA, read_raw_records
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.generations import GenerationStore
from feedloom.sources.streams import read_records
from feedloom.sources.tables import with_post_year
from feedloom.streaming import (
    compaction,
    enrichment,
    ingest,
    live,
    matching,
    quarantine,
    queries,
    replays,
    sql,
    windows,
)
from feedloom.streaming.job import END_OF_STREAM, LateRecordsError, StreamJob, wait_for
from tests.samples import SCHEMAS, STREAM_START, stream_record
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, stopped_at

NUM_BATCHES = 3
ONE_MILLISECOND_IN_MINUTES = 1 / 60_000


class StreamHarness:
    """Test harness with three file-based streams, one per entity, and a job to run on them."""

    def __init__(self, spark, folder, data_dir):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.job = StreamJob.fresh(spark, "test", state_partitions=2)
        for entity in ENTITIES:
            (folder / entity.name).mkdir()

    def __getitem__(self, entity):
        source = Endpoint(
            "parquet", f"{self.folder}/{entity.name}", schema=STREAM_RECORD_SCHEMA
        )
        return read_records(self.spark, source)

    @property
    def streams(self):
        return {entity: self[entity] for entity in ENTITIES}

    def send(self, entity, records):
        if records:
            path = (
                self.folder / entity.name / f"{records[0]['sequence_number']}.parquet"
            )
            pq.write_table(pa.Table.from_pylist(records, SCHEMAS["stream_pin"]), path)

    def send_instalment(self, batch_index, instalments=NUM_BATCHES):
        for entity in ENTITIES:
            records = pq.read_table(
                f"{self.data_dir}/stream_{entity.name}.parquet"
            ).to_pylist()
            start, end = (
                len(records) * boundary // instalments
                for boundary in (batch_index, batch_index + 1)
            )
            self.send(entity, records[start:end])


@pytest.fixture
def feed(spark, tmp_path, data_folders):
    return StreamHarness(spark, tmp_path, data_folders["awkward"])


def start_enrichment(feed):
    return enrichment.start_enrichment(
        feed[PIN], clean_pin(read_raw_records(feed.spark, feed.data_dir, PIN)), feed.job
    )


# Each entry holds the job's start function, its result reader, and the reference SQL the result must match.
APPENDING_JOBS = {
    "dedupe": (
        lambda feed: replays.start_dedupe(feed[PIN], feed.job),
        lambda job: job.table(replays.DISTINCT_PINS),
        sql.STREAM_DEDUPE_PINS,
    ),
    "join": (
        lambda feed: matching.start_post_join(
            feed[PIN], feed[GEO], feed[USER], feed.job
        ),
        lambda job: job.table(matching.JOINED_POSTS),
        sql.STREAM_JOIN_POSTS,
    ),
    "unmatched": (
        lambda feed: matching.start_unmatched_alerts(feed[PIN], feed[GEO], feed.job),
        lambda job: job.table(matching.UNMATCHED_PINS),
        sql.STREAM_UNMATCHED_PINS,
    ),
    "sessions": (
        lambda feed: windows.start_sessions(feed[PIN], feed.job),
        lambda job: job.table(windows.SESSIONS),
        sql.STREAM_POSTER_SESSIONS,
    ),
}
COMMITTING_JOBS = {
    "upsert": (
        lambda feed: replays.start_upsert(feed[PIN], feed.job),
        replays.latest_pins,
        sql.STREAM_UPSERT_LATEST_PIN,
    ),
    "upsert with snapshots": (
        lambda feed: replays.start_upsert(feed[PIN], feed.job, snapshot_every=2),
        replays.latest_pins,
        sql.STREAM_UPSERT_LATEST_PIN,
    ),
    "category counts": (
        lambda feed: live.start_category_counts(feed[PIN], feed[GEO], feed.job),
        lambda job: job.generations(live.CATEGORY_COUNTS).latest(),
        sql.STREAM_CATEGORY_COUNTS_BY_COUNTRY,
    ),
    "leaderboard": (
        lambda feed: live.start_leaderboard(feed[PIN], feed.job, size=2),
        lambda job: job.generations(live.LEADERBOARD).latest(),
        f"SELECT * FROM ({sql.STREAM_TOP_POSTERS_BY_CATEGORY}) WHERE poster_rank <= 2",
    ),
    "punctuality": (
        lambda feed: live.start_punctuality(feed[GEO], feed.job),
        lambda job: job.generations(live.PUNCTUALITY).latest(),
        sql.STREAM_LATE_POSTS_BY_DAY,
    ),
    "trending": (
        lambda feed: windows.start_trending(feed[PIN], feed.job),
        lambda job: job.generations(windows.TRENDING).all(),
        sql.STREAM_TRENDING_CATEGORIES,
    ),
    "enrichment": (
        start_enrichment,
        lambda job: job.generations(enrichment.ENRICHED_PINS).all(),
        sql.STREAM_ENRICH_POSTER_HISTORY,
    ),
}


@pytest.mark.parametrize(
    ("start", "result", "statement"), APPENDING_JOBS.values(), ids=APPENDING_JOBS
)
def test_state_survives_restarts(feed, start, result, statement):
    for batch_index in range(NUM_BATCHES):
        feed.send_instalment(batch_index)
        wait_for(start(feed))
    feed.job.heartbeat(END_OF_STREAM)
    wait_for(start(feed))
    assert_matches_sql(result(feed.job), statement, feed.data_dir)


@pytest.mark.parametrize(
    ("start", "result", "statement"), COMMITTING_JOBS.values(), ids=COMMITTING_JOBS
)
def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(
    feed, start, result, statement
):
    for batch_index in range(NUM_BATCHES):
        feed.send_instalment(batch_index)
        with stopped_at(GenerationStore, "publish", after=batch_index > 0):
            wait_for(start(feed))
        wait_for(start(feed))
    feed.job.heartbeat(END_OF_STREAM)
    wait_for(start(feed))
    assert_matches_sql(result(feed.job), statement, feed.data_dir)


def test_ingest_appends_each_record_exactly_once_across_restarts(feed):
    for batch_index in range(NUM_BATCHES):
        feed.send_instalment(batch_index)
        wait_for(*ingest.start_ingest(feed.streams, feed.job))
        assert (
            feed.job.table(PIN.name).count()
            == feed.spark.read.parquet(f"{feed.folder}/pin").count()
        )
    wait_for(*ingest.start_ingest(feed.streams, feed.job))
    assert_matches_sql(
        ingest.read_ingested_rows(feed.job), sql.STREAM_TABLE_SINK, feed.data_dir
    )


def test_record_is_accepted_or_quarantined_exactly_once_after_crash_between_commits(
    feed,
):
    for batch_index in range(2):
        feed.send_instalment(batch_index, instalments=2)
        with stopped_at(GenerationStore, "publish", call=2):
            wait_for(*quarantine.start_screening({PIN: feed[PIN]}, feed.job))
        wait_for(*quarantine.start_screening(feed.streams, feed.job))

    for entity in ENTITIES:
        payloads = dict(
            collect_rows(
                feed.spark.read.parquet(f"{feed.folder}/{entity.name}").select(
                    "sequence_number", "data"
                )
            )
        )
        rejected = (
            quarantine.quarantined(feed.job)
            .filter(f"entity = '{entity.name}'")
            .select("sequence_number", "data")
        )
        accepted = collect_rows(
            quarantine.read_accepted_records(feed.job, entity).select("sequence_number")
        )
        assert_same_rows(
            [(seq, payloads[seq]) for (seq,) in accepted] + collect_rows(rejected),
            list(payloads.items()),
        )


def test_routes_late_and_future_records_to_side_table(feed):
    delays = {
        1: 60,
        2: 60 + ONE_MILLISECOND_IN_MINUTES,
        3: -60,
        4: -60 - ONE_MILLISECOND_IN_MINUTES,
    }
    feed.send(
        GEO,
        [
            stream_record(seq, delay, {"timestamp": "2023-12-28"})
            for seq, delay in delays.items()
        ],
    )
    wait_for(live.start_punctuality(feed[GEO], feed.job))
    side_table = feed.job.generations(live.MISTIMED_LOCATIONS).all()
    assert_same_rows(
        side_table.select("sequence_number", "timing"), [(2, "late"), (4, "future")]
    )


def test_one_hour_join_bounds_are_inclusive_regardless_of_bucket_alignment(feed):
    offsets = [
        -60 - ONE_MILLISECOND_IN_MINUTES,
        -60,
        0,
        60,
        60 + ONE_MILLISECOND_IN_MINUTES,
    ]
    cases = list(
        enumerate(
            (minute, offset)
            for minute in (420, 479, 480, 510, 540)
            for offset in offsets
        )
    )
    feed.send(
        PIN, [stream_record(key, minute, {"index": key}) for key, (minute, _) in cases]
    )
    feed.send(
        GEO,
        [
            stream_record(key, minute + offset, {"ind": key})
            for key, (minute, offset) in cases
        ],
    )
    feed.send(
        USER,
        [stream_record(key, minute - 60, {"ind": key}) for key, (minute, _) in cases],
    )
    feed.job.heartbeat(END_OF_STREAM)
    wait_for(APPENDING_JOBS["join"][0](feed), APPENDING_JOBS["unmatched"][0](feed))

    for table, in_window in (
        (matching.JOINED_POSTS, True),
        (matching.UNMATCHED_PINS, False),
    ):
        expected = [
            (key,) for key, (_, offset) in cases if (abs(offset) <= 60) == in_window
        ]
        assert_same_rows(feed.job.table(table).select("ind"), expected)


def test_join_buffers_unmatched_records_across_restarts(feed):
    """Each post has a different arrival order, and heartbeats advance the watermark as far as allowed."""
    arrival_minutes = {
        PIN: [60, 60, 0, 120, 0],
        GEO: [0, 120, 60, 60, 120],
        USER: [120, 0, 60, 60, 0],
    }
    for now in (0, 60, 120, 600):
        for entity, minutes in arrival_minutes.items():
            arriving_keys = [key for key, minute in enumerate(minutes) if minute == now]
            feed.send(
                entity,
                [
                    stream_record(now + key, now, {entity.key: key})
                    for key in arriving_keys
                ],
            )
        feed.job.heartbeat(STREAM_START + timedelta(minutes=now + 60))
        wait_for(APPENDING_JOBS["join"][0](feed), APPENDING_JOBS["unmatched"][0](feed))

    assert_same_rows(
        feed.job.table(matching.JOINED_POSTS).select("ind"), [(0,), (1,), (2,), (3,)]
    )
    assert_same_rows(feed.job.table(matching.UNMATCHED_PINS).select("ind"), [(4,)])


def test_heartbeat_closes_idle_sessions_without_ending_stream(feed):
    def run_and_get_session_sizes(*minutes, heartbeat):
        feed.send(
            PIN,
            [
                stream_record(round(minute * 60_000), minute, {"poster_name": "ann"})
                for minute in minutes
            ],
        )
        feed.job.heartbeat(STREAM_START + timedelta(minutes=heartbeat))
        wait_for(windows.start_sessions(feed[PIN], feed.job))
        return [
            count
            for _, _, _, count in sorted(collect_rows(feed.job.table(windows.SESSIONS)))
        ]

    assert run_and_get_session_sizes(0, 30, heartbeat=60) == []
    assert run_and_get_session_sizes(
        60, 90 + ONE_MILLISECOND_IN_MINUTES, heartbeat=200
    ) == [3, 1]
    assert run_and_get_session_sizes(200, 201, heartbeat=300) == [3, 1, 2]


@pytest.mark.parametrize("name", ["join", "unmatched", "sessions"])
def test_state_is_evicted_as_watermark_advances(feed, name):
    def run_and_get_state_row_counts():
        query = APPENDING_JOBS[name][0](feed)
        wait_for(query)
        return [
            sum(op.numRowsTotal for op in progress.stateOperators)
            for progress in query.recentProgress
        ]

    feed.send_instalment(0, instalments=1)
    initial_row_count = run_and_get_state_row_counts()[0]
    # This heartbeat has an old timestamp, so it triggers a batch without advancing the watermark.
    feed.job.heartbeat(STREAM_START)
    assert run_and_get_state_row_counts()[-1] < initial_row_count / 3


def test_category_counts_handle_nulls_replays_and_malformed_payloads(feed):
    # All of these records, including the malformed ones, are synthetic.
    pins = [
        {"index": 1, "category": "art"},
        {"index": 1, "category": ""},
        {"index": 2},
        {"category": "art"},
        b"{",
    ]
    locations = [
        {"ind": 2, "country": "User Info Error"},
        {"ind": 1, "country": "A"},
        {"ind": None},
        {"ind": "1"},
        b"",
    ]
    for batch_index, (entity, payloads) in enumerate(
        [(PIN, pins * 2), (GEO, locations * 2), (PIN, pins)]
    ):
        feed.send(
            entity,
            [
                stream_record(100 * batch_index + i, 0, payload)
                for i, payload in enumerate(payloads)
            ],
        )
        wait_for(live.start_category_counts(feed[PIN], feed[GEO], feed.job))
    expected = [("A", "art", 1), ("A", "", 1), (None, None, 1)]
    assert_same_rows(feed.job.generations(live.CATEGORY_COUNTS).latest(), expected)


def test_category_counts_use_one_state_store_per_operator_partition_without_row_tracking(
    feed,
):
    feed.send_instalment(0)
    query = live.start_category_counts(feed[PIN], feed[GEO], feed.job)
    wait_for(query)
    state_operators = query.lastProgress.stateOperators
    assert {op.numStateStoreInstances for op in state_operators} == {
        feed.job.state_partitions
    }
    assert all(op.numRowsUpdated > 0 >= op.numRowsTotal for op in state_operators)


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("join.stateFormatVersion", "2"),
        (
            "stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
        ),
    ],
    ids=["four stores", "on the heap"],
)
def test_category_counts_resume_from_checkpoint_with_different_state_format(
    feed, setting, value
):
    start, result, statement = COMMITTING_JOBS["category counts"]
    for batch_index, conf_overrides in enumerate(
        [{f"spark.sql.streaming.{setting}": value}, {}]
    ):
        feed.send_instalment(batch_index, instalments=2)
        with overridden(feed.spark, conf_overrides):
            wait_for(start(feed))
    assert_matches_sql(result(feed.job), statement, feed.data_dir)


def test_category_counts_state_stores_do_not_preallocate_disk_space(feed):
    local_dirs = [
        Path(folder).parent
        for folder in feed.spark._jsc.sc().env().blockManager().getLocalDiskDirs()
    ]

    def find_manifests():
        return {
            Path(path)
            for folder in local_dirs
            for path in glob(f"{folder}/spark-*/StateStoreId*/*/MANIFEST-*")
        }

    manifests_before = find_manifests()
    feed.send_instalment(0)
    query = live.start_category_counts(
        feed[PIN], feed[GEO], replace(feed.job, interval="1 second")
    )
    try:
        query.processAllAvailable()
        allocated_bytes = [
            path.stat().st_blocks * 512 for path in find_manifests() - manifests_before
        ]
    finally:
        query.stop()
    assert allocated_bytes and max(allocated_bytes) < 2**20


def test_query_failure_stops_other_queries(feed):
    def fail_batch(batch_df, batch_id):
        raise ValueError("broken sink")

    feed.send_instalment(0)
    job = StreamJob.fresh(feed.spark, "endless", interval="1 second")
    healthy_query = job.append(feed[GEO], "geo")
    with pytest.raises(StreamingQueryException, match="broken sink"):
        wait_for(healthy_query, job.each_batch(feed[PIN], "pin", fail_batch))
    assert not healthy_query.isActive


def test_startup_failure_leaves_no_active_queries(feed):
    job = StreamJob.fresh(feed.spark, "endless", interval="1 second")
    with pytest.raises(AnalysisException):
        ingest.start_ingest({PIN: feed[PIN], GEO: feed[GEO].drop("data")}, job)
    assert not feed.spark.streams.active


@pytest.mark.parametrize("start", [replays.start_dedupe, live.start_leaderboard])
def test_rejects_mismatched_table_and_checkpoint(feed, start):
    feed.send_instalment(0)
    wait_for(start(feed[PIN], feed.job))
    other_job = StreamJob.fresh(feed.spark, "elsewhere")
    with pytest.raises(RuntimeError, match="already has rows"):
        start(feed[PIN], replace(feed.job, checkpoints=other_job.checkpoints))
    with pytest.raises(RuntimeError, match="has seen records"):
        start(feed[PIN], replace(feed.job, warehouse=other_job.warehouse))


def test_starting_job_preserves_session_config(feed):
    conf_before = feed.spark.conf.getAll
    feed.send_instalment(0)
    wait_for(replays.start_dedupe(feed[PIN], feed.job))
    assert feed.spark.conf.getAll == conf_before


@pytest.fixture
def interleaved(spark, data_folders, tmp_path, monkeypatch):
    """Write captures whose files each span the full time range, and cap batches below the pin capture's size."""
    for entity in ENTITIES:
        capture_df = dataset.stream_records(spark, data_folders["awkward"], entity)
        capture_df.repartition(3, "sequence_number").write.parquet(
            f"{tmp_path}/stream_{entity.name}.parquet"
        )
    batch_bytes = 0.7 * files.size(spark, f"{tmp_path}/stream_pin.parquet")
    monkeypatch.setattr(
        dataset,
        "_BATCH_BYTES_PER_CORE",
        int(batch_bytes / spark.sparkContext.defaultParallelism),
    )
    return str(tmp_path)


def test_reads_capture_from_directory_of_unordered_files(
    spark, data_folders, interleaved
):
    result_df = queries.stream_upsert_latest_pin(spark, interleaved)
    assert_matches_sql(result_df, sql.STREAM_UPSERT_LATEST_PIN, data_folders["awkward"])


@pytest.mark.parametrize(
    "name", ["join_posts", "unmatched_pins", "trending_categories", "poster_sessions"]
)
def test_watermarked_jobs_replay_unordered_capture_in_ordered_batches(
    spark, data_folders, interleaved, name
):
    with patch.object(queries, "wait_for", wraps=wait_for) as wait_for_spy:
        result_df = getattr(queries, f"stream_{name}")(spark, interleaved)
    assert wait_for_spy.call_count > 1
    assert_matches_sql(
        result_df, getattr(sql, f"STREAM_{name.upper()}"), data_folders["awkward"]
    )


@pytest.mark.parametrize("name", ["join", "unmatched", "sessions", "trending"])
def test_record_behind_watermark_fails_job(feed, name):
    start = (APPENDING_JOBS | COMMITTING_JOBS)[name][0]
    for entity in ENTITIES:
        feed.send(entity, [stream_record(1, 500, {entity.key: 1})])
    wait_for(start(feed))
    feed.send(
        PIN,
        [stream_record(2, 100, {"index": 1, "poster_name": "ann", "category": "art"})],
    )
    with pytest.raises(LateRecordsError, match="6:30:00 more disorder"):
        wait_for(start(feed))


def test_keeps_late_record_within_watermark_delay(feed):
    job = replace(feed.job, disorder="7 hours")
    for seq, minute in enumerate((500, 100)):
        feed.send(PIN, [stream_record(seq, minute, {"poster_name": "ann"})])
        if seq:
            job.heartbeat(END_OF_STREAM)
        wait_for(windows.start_sessions(feed[PIN], job))
    assert job.table(windows.SESSIONS).count() == 2


def test_arrival_gaps_predict_unmatched_pin_count(spark, data_folders):
    gaps = (
        stream_arrival_gaps(spark, data_folders["medium"])
        .filter("partner = 'geo'")
        .collect()
    )
    outside_window_count = sum(
        row.pin_records for row in gaps if (row.within_minutes or 61) > 60
    )
    assert (
        outside_window_count
        == queries.stream_unmatched_pins(spark, data_folders["medium"]).count()
    )


def test_upsert_keeps_latest_record_when_another_partition_has_higher_offsets(feed):
    schema = "partition int, offset bigint, timestamp timestamp, value string"
    messages = [
        (0, 900, STREAM_START, '{"index": 1, "title": "old"}'),
        (1, 5, STREAM_START + timedelta(seconds=1), '{"index": 1, "title": "newer"}'),
        (1, 6, STREAM_START + timedelta(seconds=1), '{"index": 1, "title": "newest"}'),
    ]
    feed.spark.createDataFrame(messages, schema).write.parquet(f"{feed.folder}/topic")
    stream_df = read_records(
        feed.spark, Endpoint("parquet", f"{feed.folder}/topic", schema=schema)
    )
    wait_for(replays.start_upsert(stream_df, feed.job))
    assert collect_rows(replays.latest_pins(feed.job).select("title")) == [("newest",)]


def test_retention_deletes_only_superseded_reports_from_current_run(feed):
    job = replace(feed.job, kept_versions=1)
    rate_limited_source = Endpoint(
        "parquet",
        f"{feed.folder}/pin",
        {"maxFilesPerTrigger": "1"},
        STREAM_RECORD_SCHEMA,
    )
    for batch_indices in ([0], [1, 2]):
        for batch_index in batch_indices:
            feed.send_instalment(batch_index)
        wait_for(
            live.start_leaderboard(read_records(feed.spark, rate_limited_source), job)
        )
    leaderboard_store = job.generations(live.LEADERBOARD)
    assert leaderboard_store.numbers() == [0, 2]
    assert_matches_sql(
        leaderboard_store.latest(), sql.STREAM_TOP_POSTERS_BY_CATEGORY, feed.data_dir
    )


@pytest.fixture
def fragmented(feed, data_folders):
    feed.data_dir = data_folders["medium"]
    for batch_index in range(8):
        feed.send_instalment(batch_index, instalments=8)
    wait_for(*ingest.start_ingest({GEO: feed[GEO]}, feed.job))
    return feed.job.table(GEO.name)


def test_compaction_preserves_rows_and_respects_target_file_size(
    feed, fragmented, tmp_path
):
    target = GenerationStore(feed.spark, f"{tmp_path}/compacted")
    large_files_df = compaction.compact_by_year(fragmented, target)
    small_files_df = compaction.compact_by_year(
        large_files_df, target, file_bytes=8_000
    )

    years = with_post_year(fragmented).select("post_year").distinct().collect()
    assert (
        len(large_files_df.inputFiles())
        == len(years)
        < len(small_files_df.inputFiles())
    )
    assert all(
        Path(path).parent.name.startswith("post_year=")
        for path in small_files_df.inputFiles()
    )
    assert_same_rows(large_files_df, with_post_year(fragmented))
    assert_same_rows(target.latest(), large_files_df)


def test_interrupted_or_lossy_compaction_is_not_published(
    feed, fragmented, tmp_path, monkeypatch
):
    target = GenerationStore(feed.spark, f"{tmp_path}/compacted")
    compaction.compact_by_year(fragmented, target)
    with stopped_at(GenerationStore, "publish"):
        compaction.compact_by_year(fragmented, target)
    monkeypatch.setattr(
        compaction, "with_post_year", lambda df: with_post_year(df).dropna()
    )
    with pytest.raises(RuntimeError, match="not published"):
        compaction.compact_by_year(fragmented, target)

    assert target.numbers() == [0]
    assert_same_rows(target.latest(), with_post_year(fragmented))
