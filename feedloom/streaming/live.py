"""Streaming reports that are updated incrementally as records arrive.

Each micro-batch merges its rows into the stored report and commits the result under its batch ID. Readers
always see a complete report, and a batch that is retried after a restart is not counted twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import GEO, KEY, PIN, Entity
from feedloom.functions.times import utc_date
from feedloom.functions.values import followers
from feedloom.operators.joins import drop_null_keys
from feedloom.operators.ranking import build_ranking_order, top_per_group
from feedloom.sources.streams import DELIVERY_COLUMNS
from feedloom.streaming.ingest import cleaned, extract_fields
from feedloom.streaming.job import StreamJob
from feedloom.streaming.replays import deduplicate_stream

CATEGORY_COUNTS = "category_counts"
LEADERBOARD = "leaderboard"
PUNCTUALITY = "punctuality"
MISTIMED_LOCATIONS = "mistimed_locations"
ON_TIME_THRESHOLD = timedelta(hours=1)

_ARRIVAL_STATUSES = ("on_time", "late", "future")
_CATEGORY_COUNTS_TUNING = {
    # With preallocation, each of the many state stores reserves megabytes of disk regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Use one join state store per partition instead of four. Existing checkpoints keep their original format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Tracking state row counts for progress metrics adds a lookup per write, and nearly every record causes a write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_category_counts(
    pins: DataFrame, locations: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Count distinct posts per country and category, with no time bound on the pin-location join.

    Pins are deduplicated by key and category, and locations by key and country, before the join. Every
    joined row is therefore a new post for its group, so the counts can be summed incrementally.
    """

    def deduplicate_by(records: DataFrame, entity: Entity, column: str) -> DataFrame:
        return deduplicate_stream(
            drop_null_keys(
                extract_fields(
                    records, entity, [entity.key, column], ["sequence_number"]
                )
            ),
            [KEY, column],
        )

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("country", "category").agg(
            F.sum("post_count").alias("post_count")
        )

    joined = deduplicate_by(pins, PIN, "category").join(
        deduplicate_by(locations, GEO, "country"), KEY
    )
    posts = joined.select("country", "category", F.lit(1).alias("post_count"))
    return job.keep_report(posts, CATEGORY_COUNTS, sum_counts, _CATEGORY_COUNTS_TUNING)


def start_leaderboard(
    pins: DataFrame, job: StreamJob, size: int = 10
) -> StreamingQuery:
    """Rank the posters in each category by their maximum follower count in that category.

    A maximum never decreases, so a poster who drops off the leaderboard can only re-enter with a new record.
    No state is needed beyond the leaderboard itself.
    """

    def get_top_posters(df: DataFrame) -> DataFrame:
        max_followers = df.groupBy("category", "poster_name").agg(
            F.max("follower_count").alias("follower_count")
        )
        order = build_ranking_order("follower_count", "poster_name")
        return top_per_group(max_followers, ["category"], order, size, "poster_rank")

    posters = extract_fields(pins, PIN, ["category", "poster_name", "follower_count"])
    follower_counts = posters.withColumn(
        "follower_count", followers(F.col("follower_count"))
    ).dropna()
    return job.keep_report(follower_counts, LEADERBOARD, get_top_posters)


def start_punctuality(
    locations: DataFrame, job: StreamJob, tolerance: timedelta = ON_TIME_THRESHOLD
) -> StreamingQuery:
    """Count on-time, late and future-dated records per day and country, writing the last two to a side table.

    There is deliberately no watermark: it would drop the late records that this job needs to detect,
    and a single bad timestamp in the future would make every other record late.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("timestamp")
    timing = (
        F.when(delay_us > tolerance_us, "late")
        .when(delay_us < -tolerance_us, "future")
        .otherwise("on_time")
    )
    count_columns = {
        f"{status}_count": (F.col("timing") == status).cast("bigint")
        for status in _ARRIVAL_STATUSES
    }
    report = job.generations(PUNCTUALITY)
    side_table = job.generations(MISTIMED_LOCATIONS)

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("post_date", "country").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        side_table.commit(batch_id, batch_df.filter(F.col("timing") != "on_time"))
        with_counts = batch_df.withColumns(
            {"post_date": utc_date(F.col("timestamp")), **count_columns}
        )
        report.fold(
            batch_id,
            with_counts.select("post_date", "country", *count_columns),
            sum_counts,
        )

    timestamped = cleaned(locations, GEO, DELIVERY_COLUMNS).dropna(subset="timestamp")
    return job.each_batch(
        timestamped.withColumn("timing", timing), PUNCTUALITY, write_batch, cache=True
    )
