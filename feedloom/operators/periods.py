"""Build validity periods from observations of a changing value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.functions.times import utc_date
from feedloom.operators.joins import fanout_join, lookup_join
from feedloom.workspace import materialize


def build_validity_periods(
    observations: DataFrame, owner_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each run of equal values into one row, valid from its first observation until the next run starts.

    `observations` must have one row per owner and timestamp, and no nulls. Runs are detected within each
    day first. Only a day's first and last runs can cross a day boundary, so only those two share a window
    partition per owner. This limits skew by keeping a high-volume owner partitioned by day.
    """
    daily_window = Window.partitionBy(owner_col, "day").orderBy("valid_from")
    daily_runs = (
        observations.select(
            owner_col,
            F.col(time_col).alias("valid_from"),
            value_col,
            utc_date(F.col(time_col)).alias("day"),
        )
        .withColumn("earlier", F.lag(value_col).over(daily_window))
        .filter(~F.equal_null(value_col, "earlier"))
        .withColumn("valid_to", F.lead("valid_from").over(daily_window))
    )

    is_first_run = F.isnull("earlier")
    interior_run_day = F.when(~is_first_run & F.isnotnull("valid_to"), F.col("day"))
    cross_day_window = Window.partitionBy(owner_col, "settled_day").orderBy(
        "valid_from"
    )
    return (
        daily_runs.withColumn("settled_day", interior_run_day)
        .withColumn(
            "continues",
            is_first_run
            & F.equal_null(value_col, F.lag(value_col).over(cross_day_window)),
        )
        # A run that continues from an earlier day contributes only its end timestamp.
        .withColumn(
            "change",
            F.when(F.col("continues"), F.col("valid_to")).otherwise(
                F.col("valid_from")
            ),
        )
        .filter(F.isnotnull("change"))
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("change").over(cross_day_window))
        )
        .filter(~F.col("continues"))
        .select(owner_col, "valid_from", "valid_to", value_col)
    )


def with_shared_timelines(
    observations: DataFrame,
    key_owners: DataFrame,
    key_timestamps: DataFrame,
    owner_col: str,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Extend `observations` to yield the same periods as adding the whole join of `key_owners` and `key_timestamps`.

    `key_owners` has one value per post key and owner; at each timestamp, an owner's highest value applies.
    Owners with the same keys and the same ranking of values share a *timeline*: the rank (`level`) in
    effect at each timestamp. A repeated value does not start a new period, so an owner needs only the
    timestamps where the level changes, plus those at and immediately after its other observations.
    """
    owner_window = Window.partitionBy(owner_col)
    ranked_df = key_owners.withColumn(
        "level", F.dense_rank().over(owner_window.orderBy(value_col))
    )
    ranked_df = materialize(
        ranked_df.withColumn(
            "timeline", F.bit_xor(F.xxhash64(KEY, "level")).over(owner_window)
        ),
        "levels",
    )
    level_values = ranked_df.select(
        owner_col, "timeline", "level", value_col
    ).distinct()
    joined_df = fanout_join(
        [ranked_df.select(KEY, "timeline", "level").distinct(), key_timestamps]
    )
    timelines = materialize(
        joined_df.groupBy("timeline", time_col).agg(F.max("level").alias("level")),
        "timelines",
    )

    join_key = F.xxhash64("timeline", "level").alias(KEY)
    level_changes = build_validity_periods(
        timelines, "timeline", time_col, "level"
    ).select(join_key, F.col("valid_from").alias(time_col))
    change_observations = fanout_join(
        [
            level_values.select(join_key, owner_col, value_col),
            materialize(level_changes, "changes"),
        ]
    ).drop(KEY)

    observed_times = lookup_join(
        observations.select(owner_col, time_col),
        level_values.filter("level = 1").select(owner_col, "timeline"),
        owner_col,
    )
    timeline_points = (
        timelines.unionByName(observed_times.drop(owner_col), allowMissingColumns=True)
        .groupBy("timeline", time_col)
        .agg(F.max("level").alias("level"))
        .withColumn("mark", F.when(F.isnotnull("level"), F.struct(time_col, "level")))
    )
    neighbours = lookup_join(
        observed_times,
        with_neighbours(timeline_points, "timeline", time_col, ["mark"]),
        ["timeline", time_col],
    )
    adjacent_observations = lookup_join(
        neighbours.select(owner_col, F.inline(F.array("mark", "mark_after"))),
        level_values,
        [owner_col, "level"],
    )
    return observations.unionByName(change_observations).unionByName(
        adjacent_observations.select(owner_col, time_col, value_col)
    )


def with_neighbours(
    df: DataFrame, owner_col: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_before` and `<col>_after`: the owner's previous and next non-null value of each of `value_cols`.

    `df` must have one row per owner and timestamp, and values must sort in timestamp order. Neighbours are
    looked up within the hour and then across hourly aggregates, which spreads a skewed owner over many tasks.
    """

    def build_neighbour_exprs(
        partition_cols: Sequence[str],
        order_col: str,
        last_prefix: str,
        first_prefix: str,
    ) -> dict[str, Column]:
        asc_window, desc_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(direction(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
            for direction in (F.asc, F.desc)
        )
        before_exprs = {
            f"{col}_before": F.max(last_prefix + col).over(asc_window)
            for col in value_cols
        }
        return before_exprs | {
            f"{col}_after": F.min(first_prefix + col).over(desc_window)
            for col in value_cols
        }

    bucketed_df = df.withColumn("_hour", F.floor(F.unix_seconds(time_col) / 3600))
    boundary_aggs = [
        agg_fn(col).alias(prefix + col)
        for col in value_cols
        for prefix, agg_fn in (("_last_", F.max), ("_first_", F.min))
    ]
    cross_hour_exprs = build_neighbour_exprs([owner_col], "_hour", "_last_", "_first_")
    cross_hour_struct = F.struct(
        *(expr.alias(name) for name, expr in cross_hour_exprs.items())
    ).alias("_outside")
    hourly_neighbours = (
        bucketed_df.groupBy(owner_col, "_hour")
        .agg(*boundary_aggs)
        .select(owner_col, "_hour", cross_hour_struct)
    )
    within_hour_exprs = build_neighbour_exprs([owner_col, "_hour"], time_col, "", "")
    return (
        bucketed_df.join(hourly_neighbours, [owner_col, "_hour"])
        .withColumns(
            {
                name: F.coalesce(expr, F.col("_outside")[name])
                for name, expr in within_hour_exprs.items()
            }
        )
        .drop("_hour", "_outside")
    )
