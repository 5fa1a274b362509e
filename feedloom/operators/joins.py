"""Skew-resistant joins for data in which one key accounts for a large share of the rows.

Every table has duplicate keys, so a plain join computes a hot key's cross product in a single task.
Choose a helper by use case:

* rows are only counted: `count_by_key` or `distinct_by_key` pre-aggregates each side before the shuffle;
* many rows join to a few rows per key: `lookup_join`;
* a many-to-many join must keep every combination: `fanout_join`;
* a small incremental batch joins to a large stored table: `prefilter_by_keys`.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.session import shuffle_partitions
from feedloom.workspace import materialize

# Target number of joined rows per task for a single key.
ROWS_PER_TASK = 100_000
# Maximum number of keys to broadcast, at a few integers each. Larger key sets use a shuffle join.
MAX_BROADCAST_KEYS = 2_000_000
# The product of three counts overflows 64 bits when each is just over two million.
WIDE_COUNT = "decimal(38, 0)"

# Enough grid cells per key and task to balance the load. A finer grid would only replicate more rows.
_CELLS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """A materialized `table` of `count` hot keys, with the number of `_slices` for each join side. Falsy when empty."""

    table: DataFrame | None = None
    count: int = 0

    def __bool__(self) -> bool:
        return self.count > 0

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with hot keys, including their `_slices`, and rows with other non-null keys."""
        keyed_df = drop_null_keys(df)
        if self.count > MAX_BROADCAST_KEYS:
            return lookup_join(keyed_df, self.table), lookup_join(
                keyed_df, self.table, how="left_anti"
            )
        return keyed_df.join(F.broadcast(self.table), KEY), keyed_df.join(
            F.broadcast(self.table), KEY, "left_anti"
        )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null post key, since they cannot match in a join."""
    return df.filter(F.isnotnull(KEY))


def count_by_key(
    df: DataFrame, *columns: Column | str, name: str = "copies"
) -> DataFrame:
    """Count the rows for each non-null post key and combination of `columns`."""
    return drop_null_keys(df).groupBy(KEY, *columns).agg(F.count("*").alias(name))


def distinct_by_key(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of `columns` for each non-null post key."""
    return drop_null_keys(df).select(KEY, *columns).distinct()


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str] = KEY,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed `rows` to `lookup_df`, which has only a few rows per key.

    Adaptive query execution splits a skewed partition across tasks, but only when both sides come
    directly from a shuffle and no later step relies on the partitioning. Adding the key's hash to the
    join keys gives this join its own partitioning, so that holds even between two aggregations by the key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left, right = (
        df.withColumn("_hash", F.xxhash64(*join_keys)) for df in (rows, lookup_df)
    )
    return left.join(right, ["_hash", *join_keys], how).drop("_hash")


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, on: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Filter `table` before joining it with `batch_df`, keeping a superset of the rows that can match.

    The key hashes of a small batch are broadcast for a semi join, so the table is scanned but very little
    of it is shuffled. For a large batch, the table is returned unfiltered.
    """
    if batch_row_count > MAX_BROADCAST_KEYS:
        return table
    key_hashes = F.broadcast(batch_df.select(F.xxhash64(*on).alias("_wanted")))
    return table.join(key_hashes, F.xxhash64(*on) == F.col("_wanted"), "left_semi")


def find_hot_keys(
    dfs: Sequence[DataFrame], rows_per_task: int = ROWS_PER_TASK
) -> HotKeys:
    """Find all keys whose join output is too large for one task. Only the key columns are read."""
    labelled_keys = [
        drop_null_keys(df).select(KEY, F.lit(side).alias("side"))
        for side, df in enumerate(dfs)
    ]
    # A key missing from one side produces no output, but the other sides' rows are still shuffled.
    counts = [
        F.greatest(F.count_if(F.col("side") == side), F.lit(1.0))
        for side in range(len(dfs))
    ]
    hot_df = (
        reduce(DataFrame.unionByName, labelled_keys)
        .groupBy(KEY)
        .agg(
            F.array(*counts).alias("rows"), reduce(operator.mul, counts).alias("joined")
        )
        .filter(F.col("joined") > rows_per_task)
    )
    if hot_df.isEmpty():
        return HotKeys()
    num_cells = _CELLS_PER_TASK * shuffle_partitions(hot_df.sparkSession)
    max_side_rows = _max_cell_side_rows(
        F.col("rows"),
        len(dfs),
        F.greatest(F.col("joined") / num_cells, F.lit(rows_per_task)),
    )
    slice_counts = F.transform(
        "rows", lambda rows: F.ceil(rows / max_side_rows).cast("int")
    )
    table = materialize(hot_df.select(KEY, slice_counts.alias("_slices")), "hot_keys")
    return HotKeys(table, table.count())


def fanout_join(dfs: Sequence[DataFrame], hot_keys: HotKeys | None = None) -> DataFrame:
    """Inner-join `dfs` on the post key, keeping every combination of their rows.

    Each hot key is salted over a grid with one axis per side. A row gets one position on its own axis and
    is replicated along the others, so every combination occurs in exactly one cell, and cells are shuffled
    independently. Exact duplicates are counted, distributed over their axis and only expanded after the
    join. Salting is deterministic and independent of input partitioning, so a retry gives the same cells.
    `hot_keys` defaults to the result of `find_hot_keys`.
    """
    hot_keys = find_hot_keys(dfs) if hot_keys is None else hot_keys
    if not hot_keys:
        return reduce(lambda left, right: left.join(right, KEY), dfs)
    salted_dfs = [_assign_grid_cells(df, side, hot_keys) for side, df in enumerate(dfs)]
    joined_df = reduce(
        lambda left, right: left.join(right, [KEY, "_cell"]), salted_dfs
    ).drop("_cell")
    for count_col in (f"_share_{side}" for side in range(len(dfs))):
        joined_df = joined_df.withColumn(
            count_col, F.explode(F.sequence(F.lit(1), count_col))
        ).drop(count_col)
    return joined_df


def joined_row_count(count_cols: Sequence[str]) -> Column:
    """Multiply pre-aggregated counts to get the number of joined rows that they represent."""
    return reduce(
        operator.mul, map(F.col, count_cols[1:]), F.col(count_cols[0]).cast(WIDE_COUNT)
    )


def _max_cell_side_rows(rows: Column, num_sides: int, rows_per_cell: Column) -> Column:
    """Return the maximum rows per side in a cell of `rows_per_cell` joined rows. Smaller sides are not split."""
    sorted_counts = F.sort_array(rows)
    side_limits = []
    for num_unsplit in range(num_sides):
        side_limits.append(F.pow(rows_per_cell, 1 / (num_sides - num_unsplit)))
        rows_per_cell = rows_per_cell / sorted_counts[num_unsplit]
    return F.array_max(F.array(*side_limits))


def _assign_grid_cells(df: DataFrame, side: int, hot_keys: HotKeys) -> DataFrame:
    """Salt rows with their grid `_cell` and add the number of duplicates that each row represents in that cell."""

    def array_product(factors: Column) -> Column:
        return F.aggregate(factors, F.lit(1), lambda acc, x: acc * x)

    hot_df, non_hot_df = hot_keys.split(df)
    num_copies = F.col("_copies")
    slice_offset = F.col("_turn")
    replica_idx = F.col("_along")
    num_slices = F.col("_slices")[side]
    stride = array_product(F.slice("_slices", 1, side))
    slice_idx = (
        F.pmod(F.xxhash64(*df.columns), num_slices) + slice_offset
    ) % num_slices
    cell = (
        replica_idx % stride
        + slice_idx * stride
        + (replica_idx - replica_idx % stride) * num_slices
    )
    salted_df = (
        hot_df.groupBy(*df.columns, "_slices")
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_turn",
            F.explode(F.sequence(F.lit(0), F.least(num_copies, num_slices) - 1)),
        )
        .withColumn(
            "_along",
            F.explode(
                F.sequence(
                    F.lit(0), F.floor(array_product(F.col("_slices")) / num_slices) - 1
                )
            ),
        )
        .select(
            *df.columns,
            cell.alias("_cell"),
            F.ceil((num_copies - slice_offset) / num_slices).alias(f"_share_{side}"),
        )
    )
    combined_df = salted_df.union(non_hot_df.select(*df.columns, F.lit(0), F.lit(1)))
    return combined_df.repartition(shuffle_partitions(df.sparkSession), KEY, "_cell")
