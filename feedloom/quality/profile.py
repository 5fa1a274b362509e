"""Column profiling for raw tables and schema drift detection for topics, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.entities import DEFAULT_FEED, ENTITIES, TEXT, Entity
from feedloom.functions.values import NULL_SENTINELS
from feedloom.functions.wire import json_type
from feedloom.operators.cleaning import union_entities
from feedloom.sources.topics import explode_records

# Strings longer than this many bytes are replaced by their SHA-256 hash before the shuffle.
_LONG_TEXT_THRESHOLD = 256


def profile_columns(raw_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Compute null, sentinel, empty-string and exact distinct counts, and the maximum string length, per column.

    All columns are profiled in one pass and one shuffle, grouped by column and value.
    """
    value_counts = (
        union_entities(
            {entity: _unpivot_columns(df) for entity, df in raw_tables.items()}
        )
        .groupBy("entity", "column_name", "value", "length")
        .agg(F.sum("rows").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return value_counts.groupBy("entity", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(F.isnull("value")).alias("null_count"),
        count_rows_where(F.col("value").isin(*NULL_SENTINELS)).alias("marker_count"),
        count_rows_where(F.col("length") == 0).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max("length").alias("max_length"),
    )


def detect_schema_drift(messages: DataFrame, feed: str = DEFAULT_FEED) -> DataFrame:
    """List each topic's fields and JSON types, when each was first seen, and whether the schema declares the field."""

    def describe_field(field: Column) -> Column:
        return F.struct(
            field["key"].alias("field_name"),
            json_type(field["value"]).alias("json_type"),
        )

    fields = F.transform(
        F.map_entries(F.from_json("record", "map<string, variant>")), describe_field
    )
    is_declared = F.coalesce(
        *(
            F.when(
                F.col("topic") == entity.topic(feed),
                F.col("field_name").isin(entity.columns),
            )
            for entity in ENTITIES
        )
    )
    return (
        explode_records(messages, feed)
        .select("topic", "arrived_at", F.inline(F.array_distinct(fields)))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("record_count"), F.min("arrived_at").alias("first_seen")
        )
        .withColumn("declared", is_declared)
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, adding a zero-count row per column so that empty tables are profiled too."""
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    # Adding zero normalises -0.0 to 0.0.
    numeric_casts = {
        name: (F.col(name) + 0).cast("string")
        for name in df.columns
        if name not in string_columns
    }
    unpivoted = (
        df.withColumns(numeric_casts)
        .unpivot([], df.columns, "column_name", "text")
        .select(
            "column_name",
            F.when(F.octet_length("text") > _LONG_TEXT_THRESHOLD, F.sha2("text", 256))
            .otherwise(F.col("text"))
            .alias("value"),
            F.when(F.col("column_name").isin(string_columns), F.length("text")).alias(
                "length"
            ),
            F.lit(1).alias("rows"),
        )
    )
    placeholders = df.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return unpivoted.unionByName(
        placeholders.withColumn("rows", F.lit(0)), allowMissingColumns=True
    )
