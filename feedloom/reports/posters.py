"""Poster reports. The data can be heavily skewed by poster, so these reports aggregate in stages or
partition by day to avoid shuffling all of a poster's posts to one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.operators.graphs import connected_components
from feedloom.operators.joins import (
    ROWS_PER_TASK,
    fanout_join,
    find_hot_keys,
    drop_null_keys,
    lookup_join,
    distinct_by_key,
)
from feedloom.operators.periods import build_validity_periods, with_shared_timelines
from feedloom.operators.ranking import add_row_number
from feedloom.session import overridden, shuffle_partitions
from feedloom.workspace import ScratchSpace, materialize

# Spark zero-pads part file numbers to only five digits.
_MAX_FILES_IN_NAME_ORDER = 100_000


def build_poster_profiles(pins: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each poster's post count, maximum follower count, top category, active period and country count."""
    valid_pins = drop_null_keys(pins).dropna(subset="poster_name")
    posts = valid_pins.groupBy(KEY, "poster_name").agg(
        F.max("follower_count").alias("followers")
    )
    post_stats = posts.groupBy("poster_name").agg(
        F.count("*").alias("post_count"), F.max("followers").alias("max_follower_count")
    )
    top_category = (
        valid_pins.dropna(subset="category")
        .groupBy("poster_name", "category")
        .agg((-F.count_distinct(KEY)).alias("lead"))
        .groupBy("poster_name")
        .agg(F.min(F.struct("lead", "category"))["category"].alias("top_category"))
    )
    location_periods = (
        drop_null_keys(locations)
        .groupBy(KEY, "country")
        .agg(
            F.min("timestamp").alias("first_post"),
            F.max("timestamp").alias("last_post"),
        )
    )
    activity_stats = (
        fanout_join([posts, location_periods], find_hot_keys([pins, locations]))
        .groupBy("poster_name")
        .agg(
            F.min("first_post").alias("first_post"),
            F.max("last_post").alias("last_post"),
            F.count_distinct("country").alias("country_count"),
        )
    )
    profiles = post_stats.join(top_category, "poster_name", "left").join(
        activity_stats, "poster_name", "left"
    )
    return profiles.fillna(0, "country_count")


def build_follower_history(
    pins: DataFrame, locations: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build the validity periods during which each poster's follower count was unchanged.

    Conflicts at the same timestamp resolve to the highest count. Hot keys, which have too many posters and
    timestamps for one task, are handled separately to avoid a cross product of the two.
    """
    follower_counts = (
        drop_null_keys(pins)
        .dropna(subset="poster_name")
        .groupBy(KEY, "poster_name")
        .agg(F.max("follower_count").alias("follower_count"))
        .dropna(subset="follower_count")
    )
    timestamps = distinct_by_key(locations, "timestamp").dropna(subset="timestamp")
    hot_keys = find_hot_keys([pins, locations], rows_per_task)
    if hot_keys:
        (hot_counts, follower_counts), (hot_timestamps, timestamps) = hot_keys.split(
            follower_counts
        ), hot_keys.split(timestamps)
    observations = follower_counts.join(timestamps, KEY).drop(KEY)
    if hot_keys:
        inputs = (
            materialize(observations, "observations"),
            hot_counts.select(*follower_counts.columns),
            hot_timestamps.select(*timestamps.columns),
        )
        observations = with_shared_timelines(
            *inputs, "poster_name", "timestamp", "follower_count"
        )
    max_followers = observations.groupBy("poster_name", "timestamp").agg(
        F.max("follower_count").alias("follower_count")
    )
    return build_validity_periods(
        max_followers, "poster_name", "timestamp", "follower_count"
    )


def rank_pins_by_followers(pins: DataFrame) -> DataFrame:
    """Rank distinct pins by descending follower count, adding the global row number as `list_position`."""
    sort_order = [
        F.desc_nulls_last("follower_count"),
        F.asc_nulls_first(KEY),
        F.asc_nulls_first("poster_name"),
    ]
    return add_row_number(
        pins.select(KEY, "poster_name", "follower_count").distinct(),
        sort_order,
        "list_position",
    )


def export_by_followers(pins: DataFrame, path: str) -> None:
    """Write the ranked pins as Parquet files that preserve the ranking when read in filename order."""
    num_partitions = min(
        shuffle_partitions(pins.sparkSession), _MAX_FILES_IN_NAME_ORDER
    )
    with overridden(
        pins.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        rank_pins_by_followers(pins).write.parquet(path)


def find_repost_communities(pins: DataFrame) -> DataFrame:
    """Group posters into communities: the connected components formed by shared images.

    Each community is labelled with its minimum poster name. Every poster of an image gets one edge to that
    image's minimum poster name, which yields the same components as adding an edge for every pair.
    """
    valid_pins = pins.dropna(subset="poster_name")
    with ScratchSpace(pins.sparkSession) as scratch:
        image_posters = scratch.save(
            valid_pins.filter(F.col("image_src") != "")
            .select("image_src", "poster_name")
            .distinct()
        )
        reposted_images = (
            image_posters.groupBy("image_src")
            .agg(F.min("poster_name").alias("target"), F.count("*").alias("posters"))
            .filter(F.col("posters") > 1)
        )
        edges = lookup_join(image_posters, reposted_images, "image_src").select(
            F.col("poster_name").alias("source"), "target"
        )
        members = connected_components(edges).withColumnRenamed("node", "poster_name")

    communities = members.groupBy("component").agg(
        F.min("poster_name").alias("smallest"), F.count("*").alias("size")
    )
    return (
        valid_pins.select("poster_name")
        .distinct()
        .join(lookup_join(members, communities, "component"), "poster_name", "left")
        .select(
            "poster_name",
            F.coalesce("smallest", "poster_name").alias("community"),
            F.coalesce("size", F.lit(1)).alias("community_size"),
        )
    )
