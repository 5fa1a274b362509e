"""Top-N per group and global row numbering that avoid sending a whole group through a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.workspace import checkpoint

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_INDEX_BITS = 33


def rank_in_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Intended for pre-aggregated data."""
    return df.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top `limit` rows of each group, with their row number in `rank_col` if provided.

    Spark applies the limit within each input partition first, so only candidate rows are shuffled.
    """
    col_name = rank_col or "_rank"
    return (
        rank_in_group(df, group_cols, order_by, col_name)
        .filter(F.col(col_name) <= limit)
        .drop("_rank")
    )


def top_with_ties(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the distinct rows with the highest `value_col` in each group. All-null groups are omitted.

    Rows are deduplicated first, since duplicates would all tie and pass the per-partition limit.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(value_col)))
    return (
        df.filter(F.isnotnull(value_col))
        .distinct()
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def build_ranking_order(count_col: str, tiebreaker_col: str) -> list[Column]:
    """Build the sort order for a ranking: `count_col` descending, then `tiebreaker_col` ascending, nulls last."""
    return [F.desc(count_col), F.asc_nulls_last(tiebreaker_col)]


def sort_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort `df` by `order_by`, breaking ties by input partition ID to spread skewed values over many tasks."""
    return df.orderBy(*order_by, F.spark_partition_id())


def add_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Sort `df` by `order_by` and prepend a global 1-based row number column.

    Each range partition is numbered by its own task, then offset by the sizes of the preceding
    partitions. The sorted rows are checkpointed so that executor loss cannot change partition boundaries.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=1,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    return sorted_df.select(
        (offset + F.col("_place") % 2**_ROW_INDEX_BITS).alias(output_col), *df.columns
    )
