"""The eleven standard reports. They count joined rows, so replayed duplicates affect the results.

A null country or category forms its own group. Rows with a null category add zero to category counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators.medians import weighted_median
from feedloom.operators.ranking import build_ranking_order, top_per_group
from feedloom.reports.facts import Facts

# Inclusive year ranges covered by the reports.
POST_YEARS = (2018, 2022)
JOIN_YEARS = (2015, 2020)

YearRange = tuple[int, int]


def category_counts_by_country(facts: Facts) -> DataFrame:
    """Count posts by country and category."""
    return _count_by_category(facts.located("country", "category")).orderBy("country")


def top_category_by_country(facts: Facts) -> DataFrame:
    """Return the most popular category in each country, breaking ties by category ascending."""
    return _get_top_category(facts.located("country", "category"), "country").orderBy(
        "country"
    )


def category_counts_by_year(facts: Facts, years: YearRange = POST_YEARS) -> DataFrame:
    """Count posts by category and year posted."""
    return _count_by_category(
        facts.located("category", "year").filter(in_year_range("year", years))
    ).orderBy("year")


def top_posters_by_country(facts: Facts) -> DataFrame:
    """Return the most followed posters in each country, including ties."""
    return facts.most_followed()


def countries_by_max_followers(facts: Facts) -> DataFrame:
    """Return countries sorted by maximum follower count, descending."""
    max_counts = (
        facts.highest_followers()
        .groupBy("country")
        .agg(F.max("follower_count").alias("max_follower_count"))
    )
    return max_counts.orderBy(*build_ranking_order("max_follower_count", "country"))


def top_country_by_followers(facts: Facts) -> DataFrame:
    """Return the single country with the most followed poster."""
    return countries_by_max_followers(facts).limit(1)


def top_category_by_age_group(facts: Facts) -> DataFrame:
    """Return the most popular category in each age group, breaking ties by category ascending."""
    return _get_top_category(facts.complete("age_group", "category"), "age_group")


def median_followers_by_age_group(facts: Facts) -> DataFrame:
    """Compute the median follower count by age group."""
    weighted_df = facts.complete("age_group", "follower_count")
    return (
        compute_median_followers(weighted_df, ["age_group"])
        .drop("value_count")
        .orderBy("age_group")
    )


def users_joined_by_year(facts: Facts, years: YearRange = JOIN_YEARS) -> DataFrame:
    """Count joined rows with a non-null user name by sign-up year (named `post_year` in the output)."""
    return (
        _get_facts_by_join_year(facts, years, "named")
        .groupBy("post_year")
        .agg(_rows(F.col("named")).alias("users_joined"))
    )


def median_followers_by_join_year(
    facts: Facts, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Compute the median follower count by sign-up year."""
    return compute_median_followers(
        _get_facts_by_join_year(facts, years, "follower_count"), ["post_year"]
    ).drop("value_count")


def median_followers_by_age_and_year(
    facts: Facts, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Compute the median follower count by age group and sign-up year."""
    group_cols = ["age_group", "post_year"]
    weighted_df = _get_facts_by_join_year(facts, years, "age_group", "follower_count")
    return (
        compute_median_followers(weighted_df, group_cols)
        .drop("value_count")
        .orderBy(*group_cols)
    )


STANDARD_REPORTS: dict[str, Callable[[Facts], DataFrame]] = {
    report.__name__: report
    for report in (
        category_counts_by_country,
        top_category_by_country,
        category_counts_by_year,
        top_posters_by_country,
        countries_by_max_followers,
        top_country_by_followers,
        top_category_by_age_group,
        median_followers_by_age_group,
        users_joined_by_year,
        median_followers_by_join_year,
        median_followers_by_age_and_year,
    )
}


def compute_median_followers(
    weighted_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's exact lower median follower count, which is always an observed value."""
    histogram = weighted_df.groupBy(*group_cols, "follower_count").agg(
        F.sum("weight").alias("weight")
    )
    medians = weighted_median(histogram, group_cols, "follower_count", "weight")
    return medians.withColumnRenamed("median", "median_follower_count")


def in_year_range(year_col: str, years: YearRange) -> Column:
    """Check if a year is in an inclusive range. Unlike two comparisons, `isin` parses the timestamp once."""
    start_year, end_year = years
    return F.col(year_col).isin(list(range(start_year, end_year + 1)))


def _rows(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("weight")).otherwise(0)).cast("bigint")


def _count_by_category(weighted_df: DataFrame) -> DataFrame:
    return weighted_df.groupBy(*weighted_df.columns[:-1]).agg(
        _rows(F.isnotnull("category")).alias("category_count")
    )


def _get_top_category(weighted_df: DataFrame, group_col: str) -> DataFrame:
    return top_per_group(
        _count_by_category(weighted_df),
        [group_col],
        build_ranking_order("category_count", "category"),
    )


def _get_facts_by_join_year(facts: Facts, years: YearRange, *columns: str) -> DataFrame:
    weighted_df = facts.complete("join_year", *columns).filter(
        in_year_range("join_year", years)
    )
    return weighted_df.withColumnRenamed("join_year", "post_year")
