"""Windowed aggregations over arrival time. Each window is emitted once, after the watermark passes its end."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import PIN
from feedloom.operators.ranking import build_ranking_order, top_per_group
from feedloom.streaming.ingest import extract_fields
from feedloom.streaming.job import StreamJob

TRENDING = "trending_categories"
SESSIONS = "poster_sessions"


def start_trending(
    pins: DataFrame,
    job: StreamJob,
    length: str = "1 hour",
    step: str = "15 minutes",
    size: int = 3,
) -> StreamingQuery:
    """Append the top categories by record count for each sliding window, breaking ties by category ascending."""
    counts = (
        _extract_arrivals(pins, job, "category")
        .groupBy(F.window("arrived_at", length, step), "category")
        .agg(F.count("*").alias("record_count"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "category",
            "record_count",
        )
    )

    def get_top_categories(closed_windows: DataFrame) -> DataFrame:
        # All categories of a window are emitted in the same micro-batch, so they can be ranked within it.
        order = build_ranking_order("record_count", "category")
        return top_per_group(
            closed_windows, ["window_start"], order, size, "category_rank"
        )

    return job.append_batches(counts, TRENDING, get_top_categories)


def start_sessions(
    pins: DataFrame, job: StreamJob, gap: str = "30 minutes"
) -> StreamingQuery:
    """Append each poster's sessions, starting a new session after inactivity longer than `gap`."""
    sessions = (
        _extract_arrivals(pins, job, "poster_name")
        .groupBy("poster_name", F.session_window("arrived_at", gap))
        .agg(
            F.min("arrived_at").alias("session_start"),
            F.max("arrived_at").alias("session_end"),
            F.count("*").alias("record_count"),
        )
    )
    return job.append(sessions.drop("session_window"), SESSIONS)


def _extract_arrivals(pins: DataFrame, job: StreamJob, field: str) -> DataFrame:
    return extract_fields(job.clocked(pins), PIN, [field], ["arrived_at"]).filter(
        F.isnotnull(field)
    )
