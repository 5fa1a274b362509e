"""Temporary views over the joined posts for ad hoc SQL analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.reports.facts import Facts
from feedloom.reports.posts import Posts

CATEGORY_RANKS = """
WITH counts AS (
    SELECT age_group, category, CAST(sum(if(category IS NULL, 0, weight)) AS BIGINT) AS category_count
    FROM post_labels
    GROUP BY age_group, category
)
SELECT *, row_number() OVER (
    PARTITION BY age_group ORDER BY category_count DESC, category ASC NULLS LAST
) AS category_rank
FROM counts
"""


def register_views(posts: Posts) -> None:
    """Register the cleaned, joined rows as two temporary views.

    `posts` contains all joined rows and columns and can be counted directly. `post_labels` contains only
    category, country and age group, and always pre-aggregates each post's rows by those columns, so count
    it with `sum(weight)`. It stays small regardless of how often a post is replayed.
    """
    posts.complete_rows().createOrReplaceTempView("posts")
    Facts(posts.facts).complete(
        "category", "country", "age_group"
    ).createOrReplaceTempView("post_labels")


def rank_categories(spark: SparkSession) -> DataFrame:
    """Rank all categories within each age group using SQL on the registered views."""
    return spark.sql(CATEGORY_RANKS)
