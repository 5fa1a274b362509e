"""Queries that train each model on a data directory. Models and metrics are saved in the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.entities import GEO
from feedloom.learning import classifier, clusters, recommender, regression, themes
from feedloom.learning.text import post_terms
from feedloom.reports.posts import Posts
from feedloom.sources.dataset import read_raw_records
from feedloom.workspace import materialize, new_folder


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's actual and predicted category, and save the model and its holdout accuracy."""
    return classifier.train_and_predict(
        Posts.in_folder(spark, data_dir).pin, new_folder(spark, "classifier")
    )


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three unused categories per poster, and save the hit rate on held-out first uses of a category."""
    return recommender.recommend_and_evaluate(
        Posts.in_folder(spark, data_dir).pin, new_folder(spark, "recommender")
    )


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each post's coordinates to the nearest of twenty k-means clusters."""
    points_df = materialize(
        clusters.get_post_coordinates(read_raw_records(spark, data_dir, GEO)), "points"
    )
    return clusters.assign_clusters(points_df, clusters.fit_centroids(points_df))


def follower_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of follower count on age and sign-up year."""
    posts = Posts.in_folder(spark, data_dir)
    return regression.fit_follower_regression(posts.pin, posts.user)


def post_topic_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's distribution over eight topics learned from titles, descriptions and tags."""
    return themes.discover_topics(
        materialize(post_terms(Posts.in_folder(spark, data_dir).pin), "post_terms")
    )
