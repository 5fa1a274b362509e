"""Stream-stream joins on post key and arrival time that produce complete posts and unmatched pins.

Both jobs add a time bucket to the join key. This spreads hot keys across the cluster and limits
comparisons to records with nearby arrival times.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import GEO, KEY, PIN, USER, Entity
from feedloom.operators.joins import drop_null_keys
from feedloom.sources.streams import DELIVERY_COLUMNS
from feedloom.streaming.ingest import cleaned, extract_fields
from feedloom.streaming.job import StreamJob

JOINED_POSTS = "joined_posts"
UNMATCHED_PINS = "unmatched_pins"
JOIN_TOLERANCE = timedelta(hours=1)

_POST_COLUMNS = {
    PIN: ("poster_name", "category", "follower_count"),
    GEO: ("country", "timestamp"),
    USER: ("user_name", "age"),
}
# Time bucket width as a multiple of the tolerance. At this width, a quarter of records also map to a second bucket.
_TOLERANCES_PER_SLOT = 8


def start_post_join(
    pins: DataFrame,
    locations: DataFrame,
    users: DataFrame,
    job: StreamJob,
    tolerance: timedelta = JOIN_TOLERANCE,
) -> StreamingQuery:
    """Join each pin to the locations and users that arrived within `tolerance` of it, and append the posts."""
    margin = _interval(tolerance)

    def to_bucket(timestamp: Column) -> Column:
        return F.floor(
            F.unix_seconds(timestamp)
            / (tolerance.total_seconds() * _TOLERANCES_PER_SLOT)
        )

    def prepare_join_input(records: DataFrame, entity: Entity) -> DataFrame:
        df = drop_null_keys(cleaned(job.clocked(records), entity, DELIVERY_COLUMNS))
        df = df.select(KEY, *DELIVERY_COLUMNS, *_POST_COLUMNS[entity])
        return df.toDF(
            KEY, f"{entity.name}_sequence", f"{entity.name}_at", *_POST_COLUMNS[entity]
        )

    posts = prepare_join_input(pins, PIN).withColumn("slot", to_bucket(F.col("pin_at")))
    for records, entity in ((locations, GEO), (users, USER)):
        arrival = F.col(f"{entity.name}_at")
        right = prepare_join_input(records, entity).withColumnRenamed(KEY, "partner")
        right = right.withColumn(
            "near",
            F.explode(
                F.sequence(to_bucket(arrival - margin), to_bucket(arrival + margin))
            ),
        )
        within_tolerance = (arrival >= F.col("pin_at") - margin) & (
            arrival <= F.col("pin_at") + margin
        )
        posts = posts.join(
            right, F.expr(f"{KEY} = partner AND slot = near") & within_tolerance
        )
        posts = posts.drop("partner", "near", f"{entity.name}_at")

    sequence_columns = [f"{entity.name}_sequence" for entity in _POST_COLUMNS]
    detail_columns = [name for names in _POST_COLUMNS.values() for name in names]
    return job.append(
        posts.select(*sequence_columns, KEY, *detail_columns),
        JOINED_POSTS,
        waits_for_clock=False,
    )


def start_unmatched_alerts(
    pins: DataFrame,
    locations: DataFrame,
    job: StreamJob,
    tolerance: timedelta = JOIN_TOLERANCE,
) -> StreamingQuery:
    """Append an alert for every pin record that has no location within `tolerance` of its arrival.

    A direct outer join would pair every duplicate of a pin with every duplicate of its location, only
    to discard those pairs. Instead, time is split into buckets one tolerance wide, and the locations
    around each bucket are aggregated into two timestamps: the last arrival before the bucket ends and
    the first at or after its start. Each pin joins to that one row, up to two tolerances after it arrived.
    """
    width_us = tolerance // timedelta(microseconds=1)
    window = F.window(
        "arrived_at", f"{3 * width_us} microseconds", f"{width_us} microseconds"
    ).alias("around")
    arrival = F.col("at")
    bucket_start = F.unix_micros("around.start") + width_us

    def assign_windows(records: DataFrame, entity: Entity) -> DataFrame:
        df = drop_null_keys(
            extract_fields(job.clocked(records), entity, [entity.key], DELIVERY_COLUMNS)
        )
        return df.select(
            KEY, "sequence_number", F.unix_micros("arrived_at").alias("at"), window
        )

    location_bounds = (
        assign_windows(locations, GEO)
        .groupBy(KEY, "around")
        .agg(
            F.max(F.when(arrival < bucket_start + width_us, arrival)).alias(
                "last_before"
            ),
            F.min(F.when(arrival >= bucket_start, arrival)).alias("first_after"),
        )
    )
    bucketed_pins = assign_windows(pins, PIN).filter(
        (arrival >= bucket_start) & (arrival < bucket_start + width_us)
    )
    has_match = (F.col("last_before") >= arrival - width_us) | (
        F.col("first_after") <= arrival + width_us
    )
    alerts = bucketed_pins.join(location_bounds, [KEY, "around"], "left").filter(
        ~F.coalesce(has_match, F.lit(False))
    )
    return job.append(
        alerts.select(
            "sequence_number", KEY, F.timestamp_micros(arrival).alias("arrived_at")
        ),
        UNMATCHED_PINS,
    )


def _interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{duration.total_seconds()}' SECOND")
