"""Delivery audits that detect missing, duplicated or inconsistent posts across ingestion paths.

Tables are compared with a union followed by an aggregation by key. Unlike a join, this combines
duplicates before the shuffle and retains keys that appear in only one table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.entities import ENTITIES, GEO, KEY, PIN, USER, Entity
from feedloom.functions.hashes import checksum
from feedloom.operators.cleaning import union_entities, with_common_key
from feedloom.operators.joins import drop_null_keys, lookup_join, count_by_key
from feedloom.operators.periods import with_neighbours
from feedloom.workspace import materialize

Tables = Mapping[Entity, DataFrame]

# 1 minute, 10 minutes, 1 hour, 6 hours, 1 day and 1 week.
GAP_THRESHOLDS_MINUTES = (1, 10, 60, 360, 1440, 10080)
_MICROS_PER_MINUTE = 60_000_000


def audit_join_fanout(raw_tables: Tables) -> DataFrame:
    """Count the keys with each combination of per-entity row counts, and the joined rows they produce."""
    count_columns = [f"{entity.name}_rows" for entity in ENTITIES]
    return (
        _keys(raw_tables)
        .groupBy(KEY)
        .agg(
            *(
                F.count_if(F.col("entity") == entity.name).alias(name)
                for entity, name in zip(ENTITIES, count_columns)
            )
        )
        .groupBy(*count_columns)
        .agg(F.count("*").alias("key_count"))
        .withColumn(
            "pin_geo_rows", F.col("key_count") * F.col("pin_rows") * F.col("geo_rows")
        )
        .withColumn("joined_rows", F.col("pin_geo_rows") * F.col("user_rows"))
    )


def find_conflicting_keys(raw_tables: Tables) -> DataFrame:
    """Return keys with conflicting rows that exact deduplication cannot resolve, and the columns that differ.

    Row checksums identify the few conflicting keys, so only their rows are compared column by column.
    """
    tables = {
        entity: drop_null_keys(with_common_key(df, entity))
        for entity, df in raw_tables.items()
    }
    checksums = {
        entity: df.select(KEY, checksum(*df.columns).alias("sum"))
        for entity, df in tables.items()
    }
    has_conflict = (F.min("sum") != F.max("sum")).alias("disagree")
    conflicts = materialize(
        union_entities(checksums)
        .groupBy("entity", KEY)
        .agg(has_conflict)
        .filter("disagree"),
        "conflicts",
    )

    def get_conflicting_rows(entity: Entity) -> DataFrame:
        return lookup_join(
            tables[entity],
            conflicts.filter(F.col("entity") == entity.name),
            KEY,
            "left_semi",
        )

    return union_entities(
        {
            entity: _summarise_conflicts(get_conflicting_rows(entity))
            for entity in tables
        }
    )


def reconcile_delivery(source_tables: Tables, landed_tables: Tables) -> DataFrame:
    """Return keys whose row counts differ between the source database and the landing zone."""
    source_rows = F.col("source_rows")
    landed_rows = F.col("landed_rows")
    status = (
        F.when(landed_rows == 0, "never_landed")
        .when(source_rows == 0, "not_in_source")
        .when(landed_rows > source_rows, "too_many")
        .otherwise("too_few")
    )
    return (
        _union_with_side_flag(_keys(source_tables), _keys(landed_tables))
        .groupBy("entity", KEY)
        .agg(
            F.count_if("first").alias("source_rows"),
            F.count_if(~F.col("first")).alias("landed_rows"),
        )
        .filter(source_rows != landed_rows)
        .withColumn("status", status)
    )


def check_batch_stream_parity(batch_tables: Tables, stream_tables: Tables) -> DataFrame:
    """Check whether batch and streaming hold the same set of cleaned rows for each key present in both."""

    def hash_tables(tables: Tables) -> DataFrame:
        # Cast to the batch schema: the paths use different integer widths for age, which affects the hash.
        aligned_tables = {
            entity: drop_null_keys(df).to(batch_tables[entity].schema)
            for entity, df in tables.items()
        }
        return union_entities(
            {entity: _hash_rows(df) for entity, df in aligned_tables.items()}
        )

    in_both = F.col("in_batch") & F.col("in_stream")
    return (
        _union_with_side_flag(hash_tables(batch_tables), hash_tables(stream_tables))
        .groupBy("entity", KEY, "high", "low")
        .agg(
            F.bool_or("first").alias("in_batch"),
            F.bool_or(~F.col("first")).alias("in_stream"),
        )
        .groupBy("entity", KEY)
        .agg(
            F.count_if("in_batch").alias("batch_versions"),
            F.count_if("in_stream").alias("stream_versions"),
            F.count_if(in_both).alias("shared_versions"),
            F.bool_and(in_both).alias("agrees"),
        )
        .filter("batch_versions > 0 AND stream_versions > 0")
    )


def compute_arrival_gaps(
    arrivals: Tables, thresholds: Sequence[int] = GAP_THRESHOLDS_MINUTES
) -> DataFrame:
    """Bucket arrival gaps between streamed pins and their geo and user records, to tune the join tolerance.

    Each table in `arrivals` has a key and `arrived_at`. As in the stream joins, duplicate pins are evaluated
    independently, using the gap to the nearest `partner` record. `within_minutes` is the first of `thresholds`
    that covers the gap, or null if the gap is larger or the partner never arrived. `joined_share` is the
    fraction of pin records with a non-null key that a tolerance of that many minutes would match.
    """
    partners = [GEO.name, USER.name]
    arrival_us = F.unix_micros("arrived_at")
    all_arrivals = union_entities(
        {entity: df.select(entity.key, "arrived_at") for entity, df in arrivals.items()}
    )
    grouped_arrivals = (
        drop_null_keys(all_arrivals)
        .groupBy(KEY, "arrived_at")
        .agg(
            F.count_if(F.col("entity") == PIN.name).alias("pins"),
            *(
                F.min(F.when(F.col("entity") == name, arrival_us)).alias(name)
                for name in partners
            ),
        )
    )
    gaps = [
        F.least(
            arrival_us - F.col(name),
            arrival_us - F.col(f"{name}_before"),
            F.col(f"{name}_after") - arrival_us,
        )
        for name in partners
    ]
    gap_bucket = F.coalesce(
        *(
            F.when(F.col("gap") <= minutes * _MICROS_PER_MINUTE, minutes)
            for minutes in thresholds
        )
    )
    partner_window = Window.partitionBy("partner")
    pin_count = F.sum("pin_records")
    cumulative_share = pin_count.over(
        partner_window.orderBy(F.asc_nulls_last("within_minutes"))
    ) / pin_count.over(partner_window)
    return (
        with_neighbours(
            materialize(grouped_arrivals, "arrivals"), KEY, "arrived_at", partners
        )
        .filter("pins > 0")
        .select("pins", *(gap.alias(name) for gap, name in zip(gaps, partners)))
        .unpivot("pins", partners, "partner", "gap")
        .groupBy("partner", gap_bucket.alias("within_minutes"))
        .agg(F.sum("pins").alias("pin_records"))
        .withColumn(
            "joined_share", F.when(F.isnotnull("within_minutes"), cumulative_share)
        )
    )


def _keys(tables: Tables) -> DataFrame:
    return drop_null_keys(
        union_entities({entity: df.select(entity.key) for entity, df in tables.items()})
    )


def _union_with_side_flag(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    return first_df.withColumn("first", F.lit(True)).unionByName(
        second_df.withColumn("first", F.lit(False))
    )


def _hash_rows(df: DataFrame) -> DataFrame:
    """Reduce each row to its key and a 128-bit hash, wide enough to avoid collisions even on the hottest key."""
    return df.select(
        KEY,
        checksum(*df.columns).alias("high"),
        checksum(*df.columns, seed=1).alias("low"),
    )


def _summarise_conflicts(df: DataFrame) -> DataFrame:
    value_columns = sorted(set(df.columns) - {KEY})

    def has_conflict(name: str) -> Column:
        return F.count(name).between(1, F.count("*") - 1) | (F.min(name) != F.max(name))

    return (
        count_by_key(df, *value_columns)
        .groupBy(KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("version_count"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in value_columns)
            ).alias("differing_columns"),
        )
    )
