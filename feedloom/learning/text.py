"""Tokenize post titles, descriptions and tags into terms for text models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.functions.values import tags
from feedloom.operators.joins import drop_null_keys, lookup_join, distinct_by_key

_WORD = r"[\p{L}\p{M}\p{N}]+"


def post_terms(pins: DataFrame) -> DataFrame:
    """Return one row per distinct text of a post, with its words and `#`-prefixed tags as `terms`.

    Every row of a post gets the post's minimum `category`. Rows are not merged, as a post can have very many.
    """
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "description")), F.lit(_WORD), 0
    )
    hashtags = F.transform(
        tags(F.lower(F.coalesce("tag_list", F.lit("")))),
        lambda tag: F.concat(F.lit("#"), tag),
    )
    categories = (
        drop_null_keys(pins).groupBy(KEY).agg(F.min("category").alias("category"))
    )
    texts = lookup_join(
        distinct_by_key(pins, "title", "description", "tag_list"), categories
    )
    return texts.select(KEY, "category", F.concat(words, hashtags).alias("terms"))


def count_terms(posts: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences (`uses`) of each `term` in the output of `post_terms`, grouped by `group_cols`."""
    exploded = posts.select(*group_cols, F.explode("terms").alias("term"))
    return exploded.groupBy(*group_cols, "term").agg(F.count("*").alias("uses"))
