"""Entry points that run each report on the raw records in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import GEO, PIN, Entity
from feedloom.operators.cleaning import clean_pin, decode_records
from feedloom.reports import (
    activity,
    categories,
    estimates,
    posters,
    standard,
    tags,
    views,
)
from feedloom.reports.facts import Facts
from feedloom.reports.posts import STANDARD_RULES, Posts, ReportRules
from feedloom.sources.dataset import read_raw_records, stream_records
from feedloom.workspace import new_folder


def _load_facts(
    spark: SparkSession, data_dir: str, rules: ReportRules = STANDARD_RULES
) -> Facts:
    return Facts(Posts.in_folder(spark, data_dir, rules).facts)


def join_pin_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned pins to the country, coordinates and timestamp of each matching location."""
    return Posts.in_folder(spark, data_dir).located_rows()


def join_pin_geo_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned pins to their locations and users, and add the user's age group."""
    return Posts.in_folder(spark, data_dir).complete_rows()


def deduplicated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pins, locations and users after deduplicating replayed records, so every row is unique."""
    return (
        Posts.in_folder(spark, data_dir, ReportRules(dedupe=True))
        .complete_rows()
        .drop("age_group", "ind_geo")
    )


def category_counts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by country and category."""
    return standard.category_counts_by_country(_load_facts(spark, data_dir))


def top_category_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category in each country."""
    return standard.top_category_by_country(_load_facts(spark, data_dir))


def category_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by category and year from 2018 to 2022."""
    return standard.category_counts_by_year(_load_facts(spark, data_dir))


def top_posters_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most followed posters in each country."""
    return standard.top_posters_by_country(_load_facts(spark, data_dir))


def countries_by_max_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries sorted by maximum follower count, descending."""
    return standard.countries_by_max_followers(_load_facts(spark, data_dir))


def top_country_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the most followed poster."""
    return standard.top_country_by_followers(_load_facts(spark, data_dir))


def top_category_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular category in each age group."""
    return standard.top_category_by_age_group(_load_facts(spark, data_dir))


def median_followers_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by age group."""
    return standard.median_followers_by_age_group(_load_facts(spark, data_dir))


def users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows with a non-null user name by sign-up year from 2015 to 2020."""
    return standard.users_joined_by_year(_load_facts(spark, data_dir))


def median_followers_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by sign-up year from 2015 to 2020."""
    return standard.median_followers_by_join_year(_load_facts(spark, data_dir))


def median_followers_by_age_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by age group and sign-up year from 2015 to 2020."""
    return standard.median_followers_by_age_and_year(_load_facts(spark, data_dir))


def category_counts_from_both_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by country and category across batch and stream records; a post in both counts once."""

    def read_batch_and_stream(entity: Entity) -> DataFrame:
        stream_df = decode_records(stream_records(spark, data_dir, entity), entity)
        return read_raw_records(spark, data_dir, entity).unionByName(stream_df)

    return categories.count_distinct_posts_by_country(Posts(read_batch_and_stream))


def top_posters_by_true_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most followed posters in each country, parsing abbreviated counts such as `2M`."""
    return standard.top_posters_by_country(
        _load_facts(spark, data_dir, ReportRules(magnitudes=True))
    )


def exact_median_by_strict_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median follower count by age group, with minors and unknown ages in a null group."""
    weighted_df = _load_facts(spark, data_dir, ReportRules(strict_ages=True)).complete(
        "age_group", "follower_count"
    )
    medians = standard.compute_median_followers(weighted_df, ["age_group"])
    return medians.withColumn("value_count", F.col("value_count").cast("bigint"))


def distinct_users_joined_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users by sign-up year from 2015 to 2020."""
    return activity.count_users_by_signup_year(Posts.in_folder(spark, data_dir))


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined rows by country and age group using ad hoc SQL on the `posts` view."""
    views.register_views(Posts.in_folder(spark, data_dir))
    return spark.sql(
        "SELECT country, age_group, count(*) AS joined_rows FROM posts GROUP BY ALL"
    )


def sql_view_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories within each age group using SQL on a view of the joined posts."""
    views.register_views(Posts.in_folder(spark, data_dir))
    return views.rank_categories(spark)


def posts_sorted_by_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all pins sorted by follower count and read the export back."""
    export_dir = new_folder(spark, "posts_by_followers")
    posters.export_by_followers(Posts.in_folder(spark, data_dir).pin, export_dir)
    return spark.read.parquet(export_dir)


def post_counts_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of post and poster counts by country, age group and category, with all subtotals."""
    return categories.build_counts_cube(Posts.in_folder(spark, data_dir))


def category_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each category from 2018 to 2022."""
    return categories.compute_year_over_year_growth(Posts.in_folder(spark, data_dir))


def category_affinity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of posts per country and its lift over the global share."""
    return categories.compute_affinity_by_country(Posts.in_folder(spark, data_dir))


def media_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share and download rate of each media type by category."""
    return categories.compute_media_mix(
        clean_pin(read_raw_records(spark, data_dir, PIN), keep=["downloaded"])
    )


def map_grid_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and top category for each one-degree grid cell."""
    return categories.aggregate_by_grid_cell(
        Posts.in_folder(spark, data_dir).pin, read_raw_records(spark, data_dir, GEO)
    )


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of users in each sign-up year cohort who post, by years since sign-up."""
    return activity.compute_cohort_activity(Posts.in_folder(spark, data_dir))


def rolling_posts_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily posts by country, with seven-day rolling and cumulative totals."""
    return activity.compute_rolling_post_counts(Posts.in_folder(spark, data_dir).geo)


def poster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per poster."""
    posts = Posts.in_folder(spark, data_dir)
    return posters.build_poster_profiles(posts.pin, posts.geo)


def poster_follower_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each poster's follower count history as validity intervals (SCD Type 2)."""
    posts = Posts.in_folder(spark, data_dir)
    return posters.build_follower_history(posts.pin, posts.geo)


def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each poster to a community: a connected component of posters linked by shared images."""
    return posters.find_repost_communities(Posts.in_folder(spark, data_dir).pin)


def top_tags_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used tags in each category."""
    return tags.top_tags_by_category(Posts.in_folder(spark, data_dir).pin)


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur in at least three posts, with their Jaccard similarity."""
    return tags.related_tags(Posts.in_folder(spark, data_dir).pin)


def tag_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's PageRank in the tag co-occurrence graph."""
    return tags.tag_importance(Posts.in_folder(spark, data_dir).pin)


def approx_distinct_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posters in each country, per year and across all years."""
    return estimates.estimate_distinct_posters(Posts.in_folder(spark, data_dir))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count percentiles by category."""
    return estimates.estimate_follower_quantiles(Posts.in_folder(spark, data_dir).pin)


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tags that account for at least 0.1% of all tag occurrences, with estimated counts."""
    return estimates.estimate_frequent_tags(Posts.in_folder(spark, data_dir).pin)
