"""Standalone queries that run each cleaner, and each cleaning or reporting step, against a data directory.

Single-step queries show the raw value alongside its result, which helps trace an unexpected
number in a report to its source.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.entities import GEO, KEY, PIN, USER
from feedloom.functions import times, values, wire
from feedloom.operators import cleaning, ranking
from feedloom.operators.joins import fanout_join
from feedloom.reports.standard import POST_YEARS, compute_median_followers
from feedloom.sources.dataset import read_raw_records, source_rows, stream_records


def clean_pin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw pins: nullify sentinels, parse follower counts, strip save path prefixes and rename the join key."""
    return cleaning.clean_pin(read_raw_records(spark, data_dir, PIN))


def clean_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw locations: nullify sentinels, build the coordinates string and parse timestamps."""
    return cleaning.clean_geo(read_raw_records(spark, data_dir, GEO))


def clean_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw users: nullify sentinels, build the full name and parse sign-up timestamps."""
    return cleaning.clean_user(read_raw_records(spark, data_dir, USER))


def _select_step_result(
    df: DataFrame, output_col: str, transform: Callable[..., Column], *input_cols: str
) -> DataFrame:
    """Select the first column (the row identifier), the input columns and the result of `transform`."""
    return df.select(
        df.columns[0], *input_cols, transform(*map(F.col, input_cols)).alias(output_col)
    )


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value sentinels in raw pins with nulls, leaving everything else unchanged."""
    return cleaning.nullify_sentinels(read_raw_records(spark, data_dir, PIN))


def rename_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename `index` in raw pins to the join key used by the other entities."""
    return cleaning.with_common_key(read_raw_records(spark, data_dir, PIN), PIN)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the pin columns used by reports, so the long text columns are never read."""
    return clean_pin(spark, data_dir).select(
        KEY, "category", "poster_name", "follower_count"
    )


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the `coordinates` string to raw locations."""
    coordinates = values.coordinates(F.col("latitude"), F.col("longitude"))
    return read_raw_records(spark, data_dir, GEO).withColumn("coordinates", coordinates)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace `latitude` and `longitude` in raw locations with the `coordinates` string."""
    return derive_column(spark, data_dir).drop("latitude", "longitude")


def qualify_join_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pin's category to each of its countries, keeping the join key from both sides."""
    geo_df = clean_geo(spark, data_dir).select(
        KEY, F.col(KEY).alias("ind_geo"), "country"
    )
    return fanout_join([clean_pin(spark, data_dir).select(KEY, "category"), geo_df])


def year_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter cleaned locations to the years covered by reports."""
    return clean_geo(spark, data_dir).filter(
        times.in_year_range(F.col("timestamp"), *POST_YEARS)
    )


def equality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloaded pins whose save directory matches their category."""
    pin_df = cleaning.clean_pin(
        read_raw_records(spark, data_dir, PIN), keep=["downloaded"]
    )
    dir_matches_category = F.substring_index("save_location", "/", -1) == F.col(
        "category"
    )
    return pin_df.filter((F.col("downloaded") == 1) & dir_matches_category).select(
        KEY, "category", "save_location"
    )


def expand_thousands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return follower counts before and after expanding `k` to `000`."""
    return _select_step_result(
        read_raw_records(spark, data_dir, PIN),
        "expanded",
        values.expand_thousands,
        "follower_count",
    )


def cast_follower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw follower counts, their values as parsed for the standard reports, and their true magnitudes."""
    parsed_df = _select_step_result(
        read_raw_records(spark, data_dir, PIN),
        "followers",
        values.followers,
        "follower_count",
    )
    return parsed_df.withColumn(
        "true_followers", values.true_followers(F.col("follower_count"))
    )


def strip_save_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return save locations before and after stripping the prefix from the path."""
    return _select_step_result(
        read_raw_records(spark, data_dir, PIN),
        "path",
        values.bare_save_location,
        "save_location",
    )


def format_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return latitudes and longitudes with the formatted coordinates string."""
    return _select_step_result(
        read_raw_records(spark, data_dir, GEO),
        "coordinates",
        values.coordinates,
        "latitude",
        "longitude",
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first and last names with the concatenated full name."""
    return _select_step_result(
        read_raw_records(spark, data_dir, USER),
        "user_name",
        values.full_name,
        "first_name",
        "last_name",
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw post timestamp strings with their parsed values."""
    return _select_step_result(
        read_raw_records(spark, data_dir, GEO),
        "instant",
        times.parse_timestamp,
        "timestamp",
    )


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-up timestamps with their UTC years."""
    return _select_step_result(
        clean_user(spark, data_dir), "join_year", times.utc_year, "date_joined"
    )


def age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ages with their standard and strict age groups."""
    age_group_df = _select_step_result(
        read_raw_records(spark, data_dir, USER), "age_group", values.age_group, "age"
    )
    return age_group_df.withColumn(
        "strict_age_group", values.age_group(F.col("age"), strict=True)
    )


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source database's post timestamps with their wire-format strings."""
    return _select_step_result(
        source_rows(spark, data_dir, GEO),
        "wire_time",
        times.format_timestamp,
        "timestamp",
    )


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise the source database's users as JSON wire records."""
    user_df = source_rows(spark, data_dir, USER)
    return user_df.select(
        KEY, wire.encode_json(wire.to_wire_record(user_df.schema)).alias("record")
    )


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the user stream's payloads to strings, returning null for invalid UTF-8."""
    records = stream_records(spark, data_dir, USER)
    return records.select(
        "sequence_number", wire.decode_utf8(F.col("data")).alias("payload")
    )


def decode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the pin stream's payloads with the declared schema, without cleaning them."""
    return cleaning.decode_records(
        stream_records(spark, data_dir, PIN), PIN, ["sequence_number"]
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the location stream's decoded records into one column per field."""
    return cleaning.decode_records(
        stream_records(spark, data_dir, GEO), GEO, ["sequence_number"]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned users with exact duplicates removed."""
    return clean_user(spark, data_dir).distinct()


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum follower count per category."""
    return (
        clean_pin(spark, data_dir)
        .groupBy("category")
        .agg(F.max("follower_count").alias("max_follower_count"))
    )


def group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lower median follower count per category."""
    return compute_median_followers(
        clean_pin(spark, data_dir).withColumn("weight", F.lit(1)), ["category"]
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort cleaned locations by country and timestamp, nulls first."""
    return ranking.sort_rows(clean_geo(spark, data_dir), "country", "timestamp")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort pins by follower count descending, nulls last."""
    return ranking.sort_rows(project_columns(spark, data_dir), F.desc("follower_count"))


def _count_by_category(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    return (
        clean_pin(spark, data_dir)
        .groupBy(*group_cols, "category")
        .agg(F.count("category").alias("category_count"))
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pin rows per category before any join; as in the reports, the null category counts zero."""
    return _count_by_category(spark, data_dir)


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pin rows per media type and category, and add the maximum count for each media type."""
    max_count = F.max("category_count").over(Window.partitionBy("is_image_or_video"))
    return _count_by_category(spark, data_dir, "is_image_or_video").withColumn(
        "max_category_count", max_count
    )


def window_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by pin count within each media type."""
    order_by = ranking.build_ranking_order("category_count", "category")
    counts = _count_by_category(spark, data_dir, "is_image_or_video")
    return ranking.rank_in_group(
        counts, ["is_image_or_video"], order_by, "category_rank"
    )


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single category with the most pin rows for each poster."""
    counts = _count_by_category(spark, data_dir, "poster_name")
    return ranking.top_per_group(
        counts,
        ["poster_name"],
        ranking.build_ranking_order("category_count", "category"),
    )


def top_per_group_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posters with the highest follower count in each category, including ties."""
    return ranking.top_with_ties(
        project_columns(spark, data_dir).drop(KEY), ["category"], "follower_count"
    )
