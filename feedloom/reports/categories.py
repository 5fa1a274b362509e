"""Category reports by location, time and media type. Post counts are deduplicated by post key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.entities import GEO, KEY, USER
from feedloom.functions.values import age_band_labels, is_valid_coordinate
from feedloom.operators.joins import (
    fanout_join,
    find_hot_keys,
    drop_null_keys,
    distinct_by_key,
)
from feedloom.reports.posts import Posts
from feedloom.reports.standard import POST_YEARS, YearRange, in_year_range


def compute_year_over_year_growth(
    posts: Posts, years: YearRange = POST_YEARS
) -> DataFrame:
    """Compute each category's post count and year-over-year growth for every year in the range."""
    start_year, end_year = years
    post_years = distinct_by_key(posts.facts(GEO), "year").filter(
        in_year_range("year", years)
    )
    yearly_counts = F.array(
        *(F.count_if(F.col("year") == year) for year in range(start_year, end_year + 1))
    )
    return (
        distinct_by_key(posts.pin.dropna(subset="category"), "category")
        .join(post_years, KEY)
        .groupBy("category")
        .agg(yearly_counts.alias("counts"))
        .select(
            "category", "counts", F.posexplode("counts").alias("place", "post_count")
        )
        .select(
            "category",
            (F.col("place") + start_year).alias("year"),
            "post_count",
            F.get("counts", F.col("place") - 1).alias("previous_count"),
        )
        .withColumn(
            "growth",
            F.try_divide(
                F.col("post_count") - F.col("previous_count"), "previous_count"
            ),
        )
    )


def count_distinct_posts_by_country(posts: Posts) -> DataFrame:
    """Count distinct posts per country and category."""
    joined = distinct_by_key(posts.pin, "category").join(
        distinct_by_key(posts.geo, "country"), KEY
    )
    return joined.groupBy("country", "category").agg(F.count("*").alias("post_count"))


def compute_affinity_by_country(posts: Posts) -> DataFrame:
    """Compute each category's share of a country's posts, and its `lift` over the category's global share."""
    counts = count_distinct_posts_by_country(posts).filter(
        "country IS NOT NULL AND category IS NOT NULL"
    )
    country_total, category_total = (
        F.sum("post_count").over(Window.partitionBy(dim))
        for dim in ("country", "category")
    )
    global_share = category_total / counts.agg(F.sum("post_count")).scalar()
    return counts.withColumn(
        "country_share", F.col("post_count") / country_total
    ).withColumn("lift", F.col("country_share") / global_share)


def compute_media_mix(pins: DataFrame) -> DataFrame:
    """Compute post counts and download rates per category and media type. `pins` must include `downloaded`."""
    group_columns = ["category", "is_image_or_video"]
    post_count = F.col("post_count")
    return (
        drop_null_keys(pins)
        .groupBy(KEY, *group_columns)
        .agg(F.bool_or(F.col("downloaded") == 1).alias("fetched"))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("post_count"),
            F.count_if("fetched").alias("downloaded_posts"),
        )
        .select(
            *group_columns,
            post_count,
            (post_count / F.sum(post_count).over(Window.partitionBy("category"))).alias(
                "category_share"
            ),
            "downloaded_posts",
            (F.col("downloaded_posts") / post_count).alias("download_rate"),
        )
    )


def aggregate_by_grid_cell(pins: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Return the post count and top category per one-degree grid cell. `coordinates` must be in numeric degrees."""
    cell_columns = ["lat_cell", "lon_cell"]
    cells = distinct_by_key(
        coordinates.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude"))),
        F.floor("latitude").cast("int").alias("lat_cell"),
        F.floor("longitude").cast("int").alias("lon_cell"),
    )
    counts = (
        cells.join(_with_subtotal(pins, "category"), KEY)
        .groupBy(*cell_columns, "by_category", "category")
        .agg(F.count("*").alias("posts"))
    )
    top_category = F.min(
        F.when(
            F.isnotnull("category"),
            F.struct((-F.col("posts")).alias("lead"), "category"),
        )
    )
    return counts.groupBy(*cell_columns).agg(
        F.max(F.when(~F.col("by_category"), F.col("posts"))).alias("post_count"),
        top_category["category"].alias("top_category"),
        F.coalesce(-top_category["lead"], F.lit(0)).alias("top_category_posts"),
    )


def build_counts_cube(posts: Posts) -> DataFrame:
    """Build a cube of exact distinct post and poster counts over country, age group and category.

    A native cube with two distinct counts would expand every joined row sixteen times. Instead, each post
    and poster appears once per (country, category) cell, with its age groups encoded as a bitmask.
    The bitmask is expanded only after those rows have been aggregated.
    """
    labels = F.lit([*age_band_labels(posts.rules.age_bands), None])
    age_bit = F.pow(
        2, F.coalesce(F.array_position(labels, F.col("age_group")), F.size(labels)) - 1
    ).cast("bigint")
    age_masks = (
        drop_null_keys(posts.facts(USER))
        .groupBy(KEY)
        .agg(F.bit_or(age_bit).alias("ages"))
    )
    cell_columns = ["by_country", "by_category", "country", "category"]

    post_cells = (
        _with_subtotal(posts.geo, "country")
        .join(_with_subtotal(posts.pin, "category"), KEY)
        .join(age_masks, KEY)
    )
    counts = (
        post_cells.unionByName(
            _get_distinct_posters_per_cell(posts, age_masks), allowMissingColumns=True
        )
        .groupBy(*cell_columns, "ages")
        .agg(F.count(KEY).alias("posts"), F.count("poster_name").alias("posters"))
    )
    is_subtotal = F.col("place") < 0
    return (
        counts.withColumn("place", F.explode(F.sequence(F.lit(-1), F.size(labels) - 1)))
        .filter(is_subtotal | (F.getbit("ages", F.greatest("place", F.lit(0))) == 1))
        .withColumns(
            {"by_age_group": ~is_subtotal, "age_group": F.get(labels, "place")}
        )
        .groupBy(
            "by_country",
            "by_age_group",
            "by_category",
            "country",
            "age_group",
            "category",
        )
        .agg(F.sum("posts").alias("post_count"), F.sum("posters").alias("poster_count"))
    )


def _get_distinct_posters_per_cell(posts: Posts, age_masks: DataFrame) -> DataFrame:
    """Return each poster once per cell and subtotal, pre-aggregating posts before the grouping sets expand them."""
    poster_categories = distinct_by_key(
        posts.pin.dropna(subset="poster_name"), "poster_name", "category"
    )
    demographics = distinct_by_key(posts.geo, "country").join(age_masks, KEY)
    dims = ["country", "category"]
    combined_age_mask = F.bit_or("ages").alias("ages")
    return (
        fanout_join(
            [poster_categories, demographics], find_hot_keys([posts.pin, posts.geo])
        )
        .groupBy("poster_name", *dims)
        .agg(combined_age_mask)
        .groupingSets(
            [["poster_name", *subset] for subset in ([], dims[:1], dims[1:], dims)],
            "poster_name",
            *dims,
        )
        .agg(
            combined_age_mask,
            *((F.grouping(dim) == 0).alias(f"by_{dim}") for dim in dims),
        )
    )


def _with_subtotal(df: DataFrame, dim: str) -> DataFrame:
    """Return one row per key and `dim` value, plus a subtotal row per key with `by_<dim>` false and `dim` null."""
    grouped = drop_null_keys(df).groupingSets([[KEY, dim], [KEY]], KEY, dim)
    return grouped.agg((F.grouping(dim) == 0).alias(f"by_{dim}"))
