"""Recommend categories to posters using item-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.learning.holdout import held_out, report_score
from feedloom.operators.cooccurrence import count_cooccurrence
from feedloom.operators.graphs import add_reverse_edges
from feedloom.operators.joins import drop_null_keys, lookup_join
from feedloom.operators.ranking import (
    build_ranking_order,
    add_row_number,
    top_per_group,
)
from feedloom.session import shuffle_partitions
from feedloom.workspace import ScratchSpace, materialise

_INTERACTION_KEY = ["poster_name", "category"]


def recommend_and_evaluate(pins: DataFrame, output_dir: str) -> DataFrame:
    """Build recommendations from the training split and evaluate them on the holdout split.

    Writes `suggestions` and their hit rate to `output_dir`, which must be a new directory.
    """
    with ScratchSpace(pins.sparkSession) as scratch:
        train_df = scratch.save(count_interactions(pins.filter(~held_out())))
        recommendations = materialise(
            recommend_categories(train_df, scratch.save), f"{output_dir}/suggestions"
        )
        report_score(
            hit_rate(
                recommendations, train_df, count_interactions(pins.filter(held_out()))
            ),
            output_dir,
        )
    return recommendations


def count_interactions(pins: DataFrame) -> DataFrame:
    """Count distinct `posts` per poster and category."""
    return (
        drop_null_keys(pins)
        .dropna(subset=_INTERACTION_KEY)
        .groupBy(*_INTERACTION_KEY)
        .agg(F.count_distinct(KEY).alias("posts"))
    )


def recommend_categories(
    interactions: DataFrame, save: Callable[[DataFrame], DataFrame], top_k: int = 3
) -> DataFrame:
    """Return the `top_k` best unused categories for each poster in `interactions`.

    Uses item-based collaborative filtering: each post adds to every other category's score the fraction
    of posters in its own category who also use that category. The most popular categories are added as
    unscored fallbacks, so a poster with too few scored candidates still gets a full list.
    """
    baskets = interactions.select(
        F.col("poster_name").alias("group"), F.array("category").alias("items")
    )
    cooccurrence = count_cooccurrence(baskets, save)
    popularity = add_row_number(
        cooccurrence.items, build_ranking_order("groups", "item"), "popularity"
    )
    edges = add_reverse_edges(
        cooccurrence.pairs.toDF("source", "target", "shared")
    ).withColumnRenamed("source", "item")
    weights = lookup_join(edges, cooccurrence.items, "item").selectExpr(
        "item AS category", "target", "shared / groups AS share"
    )
    # Materialize both tables so Spark has accurate size statistics and can broadcast them.
    weights = save(weights)
    popularity = save(popularity)

    # The join fans out to one row per target category, so repartition first even if the input is small.
    interactions = interactions.repartition(
        shuffle_partitions(interactions.sparkSession), "poster_name"
    )
    scores = lookup_join(interactions, weights, "category").selectExpr(
        "poster_name", "target AS category", "posts * share AS score"
    )
    fallback_ranks = interactions.groupBy("poster_name").agg(
        F.explode(F.sequence(F.lit(1), F.count("*") + top_k)).alias("popularity")
    )
    fallbacks = lookup_join(fallback_ranks, popularity, "popularity").selectExpr(
        "poster_name", "item AS category", "popularity"
    )
    candidates = (
        scores.unionByName(fallbacks, allowMissingColumns=True)
        .unionByName(interactions, allowMissingColumns=True)
        .groupBy(*_INTERACTION_KEY)
        .agg(
            # Round so that floating-point summation order cannot affect tie-breaking.
            F.round(F.sum("score"), 9).alias("score"),
            F.min("popularity").alias("popularity"),
            F.max("posts").alias("posts"),
        )
        .filter(F.isnull("posts"))
    )
    order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popularity"),
        F.asc("category"),
    ]
    return top_per_group(
        candidates, ["poster_name"], order, top_k, "suggestion_rank"
    ).select("poster_name", "suggestion_rank", "category")


def hit_rate(
    recommendations: DataFrame, train_df: DataFrame, holdout_df: DataFrame
) -> DataFrame:
    """Return one row with the number of `targets`, how many were recommended (`hits`) and the `hit_rate`.

    A target is a new poster-category pair in `holdout_df` whose poster and category each appear in `train_df`.
    """
    targets = (
        lookup_join(holdout_df, train_df.select("category").distinct(), "category")
        .join(train_df, "poster_name", "left_semi")
        .join(train_df, _INTERACTION_KEY, "left_anti")
    )
    hits = F.count("suggestion_rank")
    total = F.count("*")
    return targets.join(recommendations, _INTERACTION_KEY, "left").agg(
        total.alias("targets"),
        hits.alias("hits"),
        F.try_divide(hits, total).alias("hit_rate"),
    )
