"""Reports on posting activity and sign-ups over time.

There is no user ID, so users are identified by full name and sign-up timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.entities import GEO, KEY
from feedloom.functions.times import utc_date, utc_year
from feedloom.operators.joins import lookup_join, distinct_by_key
from feedloom.reports.posts import Posts
from feedloom.reports.standard import JOIN_YEARS, YearRange, in_year_range

_USER_IDENTITY_COLUMNS = ("user_name", "date_joined")


def compute_rolling_post_counts(
    locations: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compute daily, rolling (trailing `window_days`) and cumulative post counts per country.

    The windows run over daily counts, so their size depends on the number of days rather than post volume.
    """
    country_window = Window.partitionBy("country").orderBy(F.unix_date("post_date"))
    return (
        distinct_by_key(
            locations, "country", utc_date(F.col("timestamp")).alias("post_date")
        )
        .dropna(subset="post_date")
        .groupBy("country", "post_date")
        .agg(F.count("*").alias("post_count"))
        .withColumns(
            {
                f"posts_{window_days}d": F.sum("post_count").over(
                    country_window.rangeBetween(1 - window_days, 0)
                ),
                "posts_to_date": F.sum("post_count").over(country_window),
            }
        )
    )


def count_users_by_signup_year(
    posts: Posts, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Count distinct named users with a complete post by sign-up year, which is output as `post_year`."""
    complete_keys = distinct_by_key(posts.pin).join(distinct_by_key(posts.geo), KEY)
    return (
        lookup_join(_get_signups(posts, years), complete_keys)
        .groupBy(F.col("join_year").alias("post_year"))
        .agg(F.count_distinct(*_USER_IDENTITY_COLUMNS).alias("users_joined"))
    )


def compute_cohort_activity(posts: Posts, years: YearRange = JOIN_YEARS) -> DataFrame:
    """Compute the share of each sign-up cohort that posted in its sign-up year and in each later year."""
    users = _get_signups(posts, years).dropna(subset="user_name")
    cohort_sizes = users.groupBy("join_year").agg(
        F.count_distinct(*_USER_IDENTITY_COLUMNS).alias("cohort_users")
    )
    return (
        lookup_join(users, distinct_by_key(posts.facts(GEO), "year"))
        .withColumn("years_since", F.col("year") - F.col("join_year"))
        .filter(F.col("years_since") >= 0)
        .groupBy("join_year", "years_since")
        .agg(F.count_distinct(*_USER_IDENTITY_COLUMNS).alias("active_users"))
        .join(cohort_sizes, "join_year")
        .withColumn("active_share", F.col("active_users") / F.col("cohort_users"))
    )


def _get_signups(posts: Posts, years: YearRange) -> DataFrame:
    signups = posts.user.select(KEY, *_USER_IDENTITY_COLUMNS).distinct()
    return signups.withColumn("join_year", utc_year(F.col("date_joined"))).filter(
        in_year_range("join_year", years)
    )
