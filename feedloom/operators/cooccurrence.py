"""Count how many groups each pair of items shares, such as the posts in which two tags co-occur.

No task ever holds or explodes a group of unbounded size. Group sizes are computed first. Groups that fit
in a block are exploded locally, and their pairs are partially aggregated before the shuffle. Larger groups
are never exploded into item pairs: items in the same set of large groups form an equivalence class (a
*kind*), and only pairs of kinds are counted, in tiles that are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.joins import lookup_join
from feedloom.session import shuffle_partitions

# Number of items from one group that a task holds at once.
BLOCK_SIZE = 512


@dataclass(frozen=True)
class LargeGroups:
    """Co-occurrence data for groups that exceed the block size.

    `members` has one row per `group` and `item`, and `kinds` maps each `item` to its `kind`. `kind_pairs`
    has `kind_a`, `kind_b` and the number of `large` groups that they share, including both orderings
    and self-pairs.
    """

    members: DataFrame
    kinds: DataFrame
    kind_pairs: DataFrame

    def count_into(self, pairs: DataFrame) -> DataFrame:
        """Add a `large` column with the number of large groups shared by `item_a` and `item_b`."""
        columns = pairs.columns
        for suffix in "ab":
            pairs = lookup_join(
                pairs,
                self.kinds.toDF(f"item_{suffix}", f"kind_{suffix}"),
                f"item_{suffix}",
                "left",
            )
        pair_counts = lookup_join(pairs, self.kind_pairs, ["kind_a", "kind_b"], "left")
        return pair_counts.select(
            *columns, F.coalesce("large", F.lit(0)).alias("large")
        )


@dataclass(frozen=True)
class Cooccurrence:
    """Co-occurrence counts. `pairs` has the `shared` group count for each `item_a < item_b`, excluding `large` groups.

    `items` has each `item` and the number of `groups` of any size that contain it.
    """

    pairs: DataFrame
    items: DataFrame
    large: LargeGroups | None


def count_cooccurrence(
    df: DataFrame, save: Callable[[DataFrame], DataFrame], block_size: int = BLOCK_SIZE
) -> Cooccurrence:
    """Count shared groups per item pair. `df` has a `group` and an `items` array; rows of the same group are merged.

    `save` materializes a DataFrame and returns the stored copy.
    """
    large_candidates = save(
        df.groupBy("group")
        .agg(F.sum(F.size("items")).alias("listed"))
        .filter(f"listed > {block_size}")
    )
    large_groups = None
    if not large_candidates.isEmpty():
        members = save(
            lookup_join(df, large_candidates, "group")
            .select("group", F.explode("items").alias("item"))
            .distinct()
        )
        sized_members = lookup_join(members, members.groupBy("group").count(), "group")
        # A candidate may fit in a block once its items are deduplicated.
        small_groups = sized_members.filter(f"count <= {block_size}").select(
            "group", F.array("item").alias("items")
        )
        df = lookup_join(df, large_candidates, "group", "left_anti").unionByName(
            small_groups
        )
        large_groups = _build_large_groups(
            save(sized_members.filter(f"count > {block_size}").drop("count")),
            save,
            block_size,
        )

    # Each item is paired with itself once per group, so one aggregation gives both pair and item counts.
    counts = save(
        _pair_small_groups(df)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("shared"))
    )
    item_counts = counts.filter("item_a = item_b").selectExpr(
        "item_a AS item", "shared AS groups"
    )
    if large_groups:
        item_counts = (
            item_counts.union(large_groups.members.select("item", F.lit(1)))
            .groupBy("item")
            .agg(F.sum("groups").alias("groups"))
        )
    return Cooccurrence(counts.filter("item_a < item_b"), item_counts, large_groups)


def _pair_small_groups(df: DataFrame) -> DataFrame:
    """Generate item pairs, including self-pairs, for groups known to fit in one block."""
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_list("items"))))
    return (
        df.groupBy("group")
        .agg(items.alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_a"))
        .selectExpr("item_a", "explode(slice(items, place + 1, size(items))) AS item_b")
    )


def _build_large_groups(
    members: DataFrame, save: Callable[[DataFrame], DataFrame], block_size: int
) -> LargeGroups | None:
    if members.isEmpty():
        return None
    kinds = save(
        members.groupBy("item").agg(F.bit_xor(F.xxhash64("group")).alias("kind"))
    )
    group_kinds = save(
        lookup_join(members, kinds, "item")
        .selectExpr("group", "kind AS item")
        .distinct()
    )
    block_counts = group_kinds.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("cuts")
    )
    kind_pairs = (
        _build_tiles(lookup_join(group_kinds, block_counts, "group"))
        .select(F.explode("rows").alias("kind_a"), "columns")
        .selectExpr("kind_a", "explode(columns) AS kind_b")
        .groupBy("kind_a", "kind_b")
        .agg(F.count("*").alias("large"))
    )
    return LargeGroups(members, kinds, save(kind_pairs))


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split each group's item-by-item matrix into `cuts` x `cuts` tiles and collect each tile's row and column items."""
    item_block = F.col("own")
    other_block = F.col("other")
    row_tile = F.struct(item_block.alias("row"), other_block.alias("column"))
    column_tile = F.struct(other_block.alias("row"), item_block.alias("column"))
    return (
        members.withColumn("own", F.pmod(F.xxhash64("item"), F.col("cuts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .select(
            "group",
            "item",
            "own",
            F.inline(F.array_distinct(F.array(row_tile, column_tile))),
        )
        .groupBy("group", "row", "column")
        .agg(
            F.collect_list(F.when(item_block == F.col("row"), F.col("item"))).alias(
                "rows"
            ),
            F.collect_list(F.when(item_block == F.col("column"), F.col("item"))).alias(
                "columns"
            ),
        )
        # Tiles are small but expensive to process, so Spark must not coalesce these partitions by size.
        .repartition(shuffle_partitions(members.sparkSession), "group", "row", "column")
    )
