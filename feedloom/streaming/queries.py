"""Queries that run each streaming job to completion over the streams captured in a data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import ENTITIES, GEO, PIN, USER, Entity
from feedloom.operators.cleaning import clean_pin
from feedloom.sources.dataset import read_raw_records, replay_in_order, replay_stream
from feedloom.streaming import (
    enrichment,
    ingest,
    live,
    matching,
    quarantine,
    replays,
    windows,
)
from feedloom.streaming.job import END_OF_STREAM, StreamJob, wait_for
from feedloom.workspace import ScratchSpace


def _replay_streams(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> dict[Entity, DataFrame]:
    return {entity: replay_stream(spark, data_dir, entity) for entity in entities}


def _run_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *entities: Entity,
) -> StreamJob:
    """Run a job based on arrival time. The captured input is bounded, so a final heartbeat flushes pending results."""
    job = StreamJob.fresh(spark, "replay")
    with ScratchSpace(spark) as scratch:
        for streams, is_last in replay_in_order(
            spark, data_dir, entities, scratch.folder
        ):
            if is_last:
                job.heartbeat(END_OF_STREAM)
            wait_for(start(*streams, job))
    return job


def _ingest_entity(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    job = StreamJob.fresh(spark, "ingest")
    wait_for(*ingest.start_ingest(_replay_streams(spark, data_dir, entity), job))
    return job.table(entity.name)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the location stream's raw records, starting from the earliest."""
    job = StreamJob.fresh(spark, "archive")
    wait_for(job.append(replay_stream(spark, data_dir, GEO), "geo_records"))
    return job.table("geo_records")


def stream_clean_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded and cleaned pin records."""
    return _ingest_entity(spark, data_dir, PIN)


def stream_clean_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded and cleaned location records."""
    return _ingest_entity(spark, data_dir, GEO)


def stream_clean_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded and cleaned user records."""
    return _ingest_entity(spark, data_dir, USER)


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all three streams to their named tables concurrently, and return the combined rows."""
    job = StreamJob.fresh(spark, "ingest")
    wait_for(*ingest.start_ingest(_replay_streams(spark, data_dir, *ENTITIES), job))
    return ingest.read_ingested_rows(job)


def stream_payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from all three streams that fail schema validation, with the reason and payload size."""
    job = StreamJob.fresh(spark, "screening")
    wait_for(
        *quarantine.start_screening(_replay_streams(spark, data_dir, *ENTITIES), job)
    )
    return (
        quarantine.quarantined(job)
        .withColumn("byte_count", F.length("data"))
        .drop("data")
    )


def stream_dedupe_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and deduplicated pins."""
    job = StreamJob.fresh(spark, "dedupe")
    wait_for(replays.start_dedupe(replay_stream(spark, data_dir, PIN), job))
    return job.table(replays.DISTINCT_PINS)


def stream_upsert_latest_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the delivery count for each pin."""
    job = StreamJob.fresh(spark, "upsert")
    wait_for(replays.start_upsert(replay_stream(spark, data_dir, PIN), job))
    return replays.latest_pins(job)


def stream_join_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts whose location and user records arrived within an hour of the pin."""
    return _run_to_completion(
        spark, data_dir, matching.start_post_join, PIN, GEO, USER
    ).table(matching.JOINED_POSTS)


def stream_unmatched_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pin records with no matching location within an hour of their arrival."""
    return _run_to_completion(
        spark, data_dir, matching.start_unmatched_alerts, PIN, GEO
    ).table(matching.UNMATCHED_PINS)


def stream_category_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct posts per country and category."""
    job = StreamJob.fresh(spark, "category_counts")
    wait_for(
        live.start_category_counts(
            *_replay_streams(spark, data_dir, PIN, GEO).values(), job
        )
    )
    return job.generations(live.CATEGORY_COUNTS).latest()


def stream_top_posters_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current top ten posters by follower count in each category."""
    job = StreamJob.fresh(spark, "leaderboard")
    wait_for(live.start_leaderboard(replay_stream(spark, data_dir, PIN), job))
    return job.generations(live.LEADERBOARD).latest()


def stream_late_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and future-dated location records per post date and country."""
    job = StreamJob.fresh(spark, "punctuality")
    wait_for(live.start_punctuality(replay_stream(spark, data_dir, GEO), job))
    return job.generations(live.PUNCTUALITY).latest()


def stream_enrich_poster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pin record with its poster's history from the landed data."""
    job = StreamJob.fresh(spark, "enrichment")
    landed_pins = clean_pin(read_raw_records(spark, data_dir, PIN))
    wait_for(
        enrichment.start_enrichment(
            replay_stream(spark, data_dir, PIN), landed_pins, job
        )
    )
    return job.generations(enrichment.ENRICHED_PINS).all()


def stream_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by record count per one-hour window, sliding every fifteen minutes."""
    return (
        _run_to_completion(spark, data_dir, windows.start_trending, PIN)
        .generations(windows.TRENDING)
        .all()
    )


def stream_poster_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poster's sessions, using a thirty-minute inactivity gap."""
    return _run_to_completion(spark, data_dir, windows.start_sessions, PIN).table(
        windows.SESSIONS
    )
