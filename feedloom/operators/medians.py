"""Exact medians of weighted values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A 32-bit value splits into a band (high bits) and an offset (low bits), each with at most 65,536 distinct values.
_BAND_BITS = 16


def weighted_median(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute each group's `value_count` and lower `median` from one row per group and integer value.

    Values are weighted by `weight_col` and nulls are ignored; an all-null group has a null median. The
    first pass finds the band of values containing the median rank and the second searches that band,
    so no window partition exceeds the band size, regardless of group size.
    """
    banded_df = histogram.select(
        F.struct(*group_cols).alias("group"),
        F.struct(F.shiftright(value_col, _BAND_BITS)).alias("band"),
        F.col(value_col).alias("value"),
        F.when(F.isnotnull(value_col), F.col(weight_col)).otherwise(0).alias("weight"),
    )
    group_window = Window.partitionBy("group")
    prior_weight = F.col("before")
    total_weight = F.col("value_count")
    median_bands = (
        banded_df.groupBy("group", "band")
        .agg(F.sum("weight").alias("inside"))
        .withColumn(
            "before",
            F.sum("inside").over(group_window.orderBy("band")) - F.col("inside"),
        )
        .withColumn("value_count", F.sum("inside").over(group_window))
        .filter(
            ((prior_weight * 2 < total_weight) | (total_weight == 0))
            & ((prior_weight + F.col("inside")) * 2 >= total_weight)
        )
    )
    return (
        banded_df.join(median_bands, ["group", "band"])
        .withColumn(
            "reached",
            prior_weight + F.sum("weight").over(group_window.orderBy("value")),
        )
        .filter(F.col("reached") * 2 >= total_weight)
        .groupBy("group", "value_count")
        .agg(F.min("value").alias("median"))
        .select("group.*", "value_count", "median")
    )
