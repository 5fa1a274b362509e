"""Multiple linear regression of log follower count on age and sign-up year."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import utc_year
from feedloom.operators.joins import lookup_join, distinct_by_key
from feedloom.reports.standard import JOIN_YEARS, YearRange, in_year_range

VALID_AGE_RANGE = (18, 100)


def fit_follower_regression(
    pins: DataFrame, users: DataFrame, years: YearRange = JOIN_YEARS
) -> DataFrame:
    """Return one row with the least-squares fit of `ln(1 + followers)` on age and sign-up year minus `years[0]`.

    There are only a few hundred (age, year) groups. Each is aggregated to its count, mean and variance,
    from which the normal equations give the same fit as the individual examples. The coefficients are
    null if the (age, year) points are collinear, since there is then no unique solution.
    """
    valid_users = users.filter(F.col("age").between(*VALID_AGE_RANGE))
    user_features = distinct_by_key(
        valid_users, "age", utc_year(F.col("date_joined")).alias("joined")
    ).filter(in_year_range("joined", years))
    examples = lookup_join(
        distinct_by_key(pins.filter(F.col("follower_count") >= 0), "follower_count"),
        user_features,
    )
    group_stats = examples.groupBy(
        "age", (F.col("joined") - years[0]).alias("year")
    ).agg(
        F.count("*").alias("examples"),
        F.avg(F.log1p("follower_count")).alias("reach"),
        F.var_pop(F.log1p("follower_count")).alias("spread"),
        F.min("follower_count").alias("lowest"),
        F.max("follower_count").alias("highest"),
    )

    determinant = F.when(
        _is_non_collinear(F.col("points")),
        F.expr("age_age * year_year - age_year * age_year"),
    )
    slopes = {
        "age_slope": F.expr("age_reach * year_year - year_reach * age_year")
        / determinant,
        "year_slope": F.expr("year_reach * age_age - age_reach * age_year")
        / determinant,
    }
    explained_variance = "age_slope * age_reach + year_slope * year_reach"
    return (
        _compute_moments(group_stats)
        .withColumns(slopes)
        .selectExpr(
            "example_count",
            "mean_reach - age_slope * mean_age - year_slope * mean_year AS intercept",
            *slopes,
            f"if(varies, ({explained_variance}) / (reach_reach + mean_spread), NULL) AS r_squared",
        )
    )


def _compute_moments(group_stats: DataFrame) -> DataFrame:
    """Return one row of count-weighted means (e.g. `mean_age`) and between-group covariances (e.g. `age_year`)."""

    def mean_sql(term: str) -> str:
        return f"(sum(examples * {term}) / sum(examples))"

    variables = ("age", "year", "reach")
    pairs = combinations_with_replacement(variables, 2)
    return group_stats.selectExpr(
        "coalesce(sum(examples), 0) AS example_count",
        "collect_list(struct(age AS x, year AS y)) AS points",
        "min(lowest) < max(highest) AS varies",
        *(f"{mean_sql(name)} AS mean_{name}" for name in (*variables, "spread")),
        *(
            f"{mean_sql(f'{x} * {y}')} - {mean_sql(x)} * {mean_sql(y)} AS {x}_{y}"
            for x, y in pairs
        ),
    )


def _is_non_collinear(points: Column) -> Column:
    """Check whether any point is off the line through the first two. Exact for distinct integer points."""
    first, second = F.get(points, 0), F.get(points, 1)
    return F.exists(
        points,
        lambda p: (second.x - first.x) * (p.y - first.y)
        != (second.y - first.y) * (p.x - first.x),
    )
