"""Clean raw records. The same functions work on batch and streaming DataFrames.

Cleaning is a projection, so it never adds or removes rows and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.entities import GEO, KEY, PIN, TIME, USER, Entity
from feedloom.functions import values
from feedloom.functions.times import parse_timestamp
from feedloom.functions.values import NULL_SENTINELS
from feedloom.functions.wire import decode_json_object, decode_utf8


def nullify_sentinels(
    df: DataFrame, markers: Sequence[str] = NULL_SENTINELS
) -> DataFrame:
    """Replace string values that exactly match a missing-value marker with null."""
    return df.replace(list(markers), None) if markers else df


def with_common_key(df: DataFrame, entity: Entity) -> DataFrame:
    """Rename the entity's post key to the join key shared by all cleaned tables."""
    return df.withColumnRenamed(entity.key, KEY)


def clean_pin(
    raw: DataFrame,
    keep: Sequence[str] = (),
    markers: Sequence[str] = NULL_SENTINELS,
    magnitudes: bool = False,
) -> DataFrame:
    """Clean pin records, parsing follower counts and reducing save locations to their paths.

    `keep` lists extra columns to pass through, such as `downloaded`. With `magnitudes`, follower
    counts are 64-bit and abbreviations such as `1.5k` and `2M` are expanded to their full values.
    """
    parse_followers = values.true_followers if magnitudes else values.followers
    return nullify_sentinels(raw, markers).select(
        F.col(PIN.key).alias(KEY),
        "unique_id",
        "title",
        "description",
        parse_followers(F.col("follower_count")).alias("follower_count"),
        "poster_name",
        "tag_list",
        "is_image_or_video",
        "image_src",
        values.bare_save_location(F.col("save_location")).alias("save_location"),
        "category",
        *keep,
    )


def clean_geo(
    raw: DataFrame, keep: Sequence[str] = (), markers: Sequence[str] = NULL_SENTINELS
) -> DataFrame:
    """Clean location records, combining latitude and longitude into one string and parsing the timestamp."""
    coordinates = values.coordinates(F.col("latitude"), F.col("longitude")).alias(
        "coordinates"
    )
    return nullify_sentinels(raw, markers).select(
        KEY, "country", coordinates, _ensure_timestamp(raw, "timestamp"), *keep
    )


def clean_user(
    raw: DataFrame, keep: Sequence[str] = (), markers: Sequence[str] = NULL_SENTINELS
) -> DataFrame:
    """Clean user records, combining first and last names and parsing the sign-up timestamp."""
    user_name = values.full_name(F.col("first_name"), F.col("last_name")).alias(
        "user_name"
    )
    return nullify_sentinels(raw, markers).select(
        KEY, user_name, "age", _ensure_timestamp(raw, "date_joined"), *keep
    )


def clean(raw: DataFrame, entity: Entity, keep: Sequence[str] = ()) -> DataFrame:
    """Clean any entity's records using the default options."""
    return {PIN: clean_pin, GEO: clean_geo, USER: clean_user}[entity](raw, keep)


def decode_records(
    df: DataFrame,
    entity: Entity,
    keep: Sequence[str] = (),
    payload: str = "data",
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Parse a binary or string JSON column into an entity's raw columns, optionally limited to `fields`.

    A malformed payload gives a row of nulls. The record is expanded by a generator to block predicate
    pushdown, so each payload is parsed once regardless of downstream filters.
    """
    schema = StructType(
        [
            field
            for field in entity.wire_schema
            if fields is None or field.name in fields
        ]
    )
    record = decode_json_object(decode_utf8(F.col(payload)), schema)
    return df.select(F.inline_outer(F.array(record)), *keep).select(
        *schema.names, *keep
    )


def union_entities(entity_dfs: Mapping[Entity, DataFrame]) -> DataFrame:
    """Union the entities' DataFrames by name, adding a leading `entity` column. Missing columns are null."""
    labelled_dfs = [
        with_common_key(df, entity).select(F.lit(entity.name).alias("entity"), "*")
        for entity, df in entity_dfs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def _ensure_timestamp(df: DataFrame, col_name: str) -> Column:
    """Parse a column as a timestamp if needed. Files and messages use strings; the source database uses timestamps."""
    return (
        F.col(col_name)
        if df.schema[col_name].dataType == TIME
        else parse_timestamp(F.col(col_name)).alias(col_name)
    )
