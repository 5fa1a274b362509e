"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size sketch instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import GEO, KEY
from feedloom.operators.joins import find_hot_keys, distinct_by_key
from feedloom.reports.posts import Posts
from feedloom.reports.tags import explode_tags

# Sketches are first merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 512


def estimate_distinct_posters(posts: Posts, precision: int = 14) -> DataFrame:
    """Estimate distinct posters per country and year. A null year marks the total across all years.

    Uses HyperLogLog with `2 ** precision` registers; the default has a standard error of 0.8 percent.
    """
    # Hash the names because the sketch ignores empty strings. Hashes are also cheaper to shuffle.
    posters = distinct_by_key(
        posts.pin.dropna(subset="poster_name"),
        F.xxhash64("poster_name").alias("poster"),
    )
    country_years = distinct_by_key(posts.facts(GEO), "country", "year").dropna(
        subset="year"
    )
    sketch = F.hll_sketch_agg("poster", precision).alias("sketch")
    hot_keys = find_hot_keys([posts.pin, posts.geo])
    hot_posters, regular_posters = (
        hot_keys.split(posters) if hot_keys else (None, posters)
    )

    sketches = (
        regular_posters.join(country_years, KEY).groupBy("country", "year").agg(sketch)
    )
    if hot_keys:
        # Aggregate each hot key's posters into one sketch before the join to limit fan-out.
        sketches = sketches.unionByName(
            hot_posters.groupBy(KEY).agg(sketch).join(country_years, KEY).drop(KEY)
        )
    year_rollup = sketches.groupingSets(
        [["country", "year"], ["country"]], "country", "year"
    )
    return year_rollup.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("poster_estimate")
    )


def estimate_follower_quantiles(
    pins: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate follower count percentiles per category, with a relative rank error of at most `1 / accuracy`."""
    quantiles = F.percentile_approx(
        "follower_count", [percentile / 100 for percentile in percentiles], accuracy
    )
    return pins.groupBy("category").agg(
        F.count("follower_count").alias("value_count"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def estimate_frequent_tags(pins: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every tag that accounts for at least `1 / one_in` of all tag occurrences, with its estimated count.

    A frequent-items sketch with `m` counters overestimates by at most `3.5 / m` of all occurrences and never
    underestimates. It is sized so that the error stays below half the threshold. Rare tags are
    discarded before the shuffle.
    """
    num_counters = 2 ** math.ceil(math.log2(7 * one_in))
    sketches = (
        explode_tags(pins)
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(tag, {num_counters})").alias("sketch"),
            F.count("*").alias("uses"),
        )
        # Group by a constant, or an empty partition would emit an empty sketch, which Spark cannot serialise.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("uses").alias("uses"),
        )
    )
    return (
        sketches.select(
            "uses", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .filter(F.col("count") * one_in >= F.col("uses"))
        .select(F.col("item").alias("tag"), F.col("count").alias("count_estimate"))
    )
