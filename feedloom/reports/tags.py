"""Tag frequency, co-occurrence and centrality reports.

A post's tags are the distinct tags across all its rows, so replayed records and duplicates in a list count once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.functions.values import tags
from feedloom.operators.cooccurrence import (
    BLOCK_SIZE,
    Cooccurrence,
    LargeGroups,
    count_cooccurrence,
)
from feedloom.operators.graphs import add_reverse_edges, page_rank
from feedloom.operators.joins import fanout_join, drop_null_keys, lookup_join
from feedloom.operators.ranking import build_ranking_order, top_per_group
from feedloom.workspace import ScratchSpace, materialize


def explode_tags(pins: DataFrame, *columns: str) -> DataFrame:
    """Explode each pin row into one row per `tag`, keeping the given columns."""
    return pins.select(*columns, F.explode(tags(F.col("tag_list"))).alias("tag"))


def top_tags_by_category(pins: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` tags by distinct post count, breaking ties by tag ascending."""
    counts = (
        explode_tags(drop_null_keys(pins).dropna(subset="category"), KEY, "category")
        .groupBy("category", "tag")
        .agg(F.count_distinct(KEY).alias("post_count"))
    )
    return top_per_group(
        counts,
        ["category"],
        build_ranking_order("post_count", "tag"),
        top_n,
        "tag_rank",
    )


def related_tags(
    pins: DataFrame, min_shared: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return tag pairs that co-occur in at least `min_shared` posts, with their Jaccard similarity.

    Large posts, such as a hot key shared by many distinct rows, only add to the counts of candidate pairs
    from other posts. They generate a candidate only if the pair reaches `min_shared` on large posts alone.
    """
    cooccurrence = count_cooccurrence(
        _get_tag_lists(pins), partial(materialize, label="tag_pairs"), block_size
    )
    pairs = cooccurrence.pairs
    shared_count = F.col("shared")
    if cooccurrence.large:
        candidates = pairs.union(
            _build_large_post_pairs(cooccurrence.large, min_shared).withColumn(
                "shared", F.lit(0)
            )
        )
        counts = cooccurrence.large.count_into(
            candidates.groupBy("item_a", "item_b").agg(
                F.sum(shared_count).alias("shared")
            )
        )
        pairs = counts.withColumn("shared", shared_count + F.col("large"))
    union_count = F.col("groups_a") + F.col("groups_b") - shared_count
    return _filter_pairs_by_items(
        pairs.filter(shared_count >= min_shared),
        cooccurrence.items.filter(F.col("groups") >= min_shared),
    ).select(
        F.col("item_a").alias("tag_a"),
        F.col("item_b").alias("tag_b"),
        shared_count.alias("shared_posts"),
        (shared_count / union_count).alias("overlap"),
    )


def tag_importance(
    pins: DataFrame, iterations: int = 10, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the degree and PageRank of each co-occurring tag, weighting edges by shared post count.

    Every pair of tags in a post forms an edge. Large posts are represented as cliques, so their edges are
    never materialized.
    """
    with ScratchSpace(pins.sparkSession) as scratch:
        cooccurrence = count_cooccurrence(
            _get_tag_lists(pins), scratch.save, block_size
        )
        cliques = cooccurrence.large and cooccurrence.large.members.selectExpr(
            "group AS clique", "item AS node"
        )
        edges = add_reverse_edges(cooccurrence.pairs.toDF("source", "target", "weight"))
        scores = page_rank(edges, scratch.save, cliques, iterations)
        return materialize(
            _count_tag_links(cooccurrence)
            .join(scores, "node")
            .withColumnRenamed("node", "tag"),
            "tag_importance",
        )


def _get_tag_lists(pins: DataFrame) -> DataFrame:
    tagged_pins = drop_null_keys(pins).dropna(subset="tag_list")
    return tagged_pins.select(
        F.col(KEY).alias("group"), tags(F.col("tag_list")).alias("items")
    )


def _filter_pairs_by_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = lookup_join(
            pairs,
            items.toDF(*(f"{name}_{side}" for name in items.columns)),
            f"item_{side}",
        )
    return pairs


def _build_large_post_pairs(large_groups: LargeGroups, min_shared: int) -> DataFrame:
    frequent_pairs = large_groups.kind_pairs.filter(
        F.col("large") >= min_shared
    ).withColumn(KEY, F.struct("kind_a", "kind_b"))
    join_inputs = [
        lookup_join(
            large_groups.kinds.toDF(f"item_{side}", f"kind_{side}"),
            frequent_pairs,
            f"kind_{side}",
        ).select(KEY, f"item_{side}")
        for side in "ab"
    ]
    return fanout_join(join_inputs).filter("item_a < item_b").drop(KEY)


def _count_tag_links(cooccurrence: Cooccurrence) -> DataFrame:
    """Count each tag's neighbors: tags whose `kind` shares a large post with its own, plus other paired tags."""
    large_groups = cooccurrence.large
    pairs = (
        large_groups.count_into(cooccurrence.pairs).filter("large = 0")
        if large_groups
        else cooccurrence.pairs
    )
    links = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("node"), F.lit(1).alias("links")
    )
    if large_groups:
        kind_sizes = large_groups.kinds.groupBy(F.col("kind").alias("kind_b")).count()
        neighbors_by_kind = lookup_join(
            large_groups.kind_pairs, kind_sizes, "kind_b"
        ).groupBy(F.col("kind_a").alias("kind"))
        kind_degrees = neighbors_by_kind.agg((F.sum("count") - 1).alias("links"))
        links = links.union(
            lookup_join(large_groups.kinds, kind_degrees, "kind").select(
                "item", "links"
            )
        )
    return links.groupBy("node").agg(F.sum("links").alias("link_count"))
