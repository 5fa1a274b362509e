"""Independent DuckDB reference queries for each cleaner and step, run against a data directory's tables."""

from __future__ import annotations

from collections.abc import Callable

from feedloom.entities import GEO, PIN, Entity
from feedloom.functions import sql as fn

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
}


def _nullify_sentinels_sql(*cols: str) -> str:
    return ", ".join(f"{fn.nullify_sentinel(col)} AS {col}" for col in cols)


def cleaned_pins(rows: str, keep: str = "") -> str:
    return f"""SELECT "index" AS ind, {_nullify_sentinels_sql("unique_id", "title", "description")},
        {fn.followers("follower_count")} AS follower_count,
        {_nullify_sentinels_sql("poster_name", "tag_list", "is_image_or_video", "image_src")},
        replace({fn.nullify_sentinel("save_location")}, 'Local save in ', '') AS save_location,
        {_nullify_sentinels_sql("category")}, {keep} FROM {rows}"""


def cleaned_locations(
    rows: str, keep: str = "", time: Callable[[str], str] = fn.instant
) -> str:
    return f"""SELECT ind, {_nullify_sentinels_sql("country")}, {fn.coordinates("latitude", "longitude")} AS coordinates,
        {time('"timestamp"')} AS "timestamp", {keep} FROM {rows}"""


def cleaned_users(
    rows: str, keep: str = "", time: Callable[[str], str] = fn.instant
) -> str:
    return f"""SELECT ind, {fn.nullify_sentinel("first_name")} || ' ' || {fn.nullify_sentinel("last_name")} AS user_name, age,
        {time("date_joined")} AS date_joined, {keep} FROM {rows}"""


def decoded(entity: Entity, rows: str) -> str:
    """Build a subquery that flattens the JSON `record` column of `rows` into the entity's columns."""
    fields = ", ".join(
        f'{fn.extract_json_field("record", field.name, _DUCKDB_TYPES[field.dataType.simpleString()])} AS "{field.name}"'
        for field in entity.wire_schema
    )
    return f"(SELECT {fields}, * FROM {rows})"


def decoded_stream_sql(entity: Entity) -> str:
    """Build a subquery that decodes the records of an entity's stream."""
    return decoded(
        entity,
        f"""(SELECT sequence_number, {fn.utc("arrived_at")} AS arrived_at, data,
            {fn.parse_json_object("try(decode(data))")} AS record FROM stream_{entity.name})""",
    )


CLEAN_PIN = cleaned_pins("raw_pin")
CLEAN_GEO = cleaned_locations("raw_geo")
CLEAN_USER = cleaned_users("raw_user")

_PIN_STRING_COLUMNS = [
    field.name for field in PIN.wire_schema if field.dataType.simpleString() == "string"
]
NULL_SENTINELS = (
    f"SELECT * REPLACE ({_nullify_sentinels_sql(*_PIN_STRING_COLUMNS)}) FROM raw_pin"
)
RENAME_KEY = 'SELECT "index" AS ind, * EXCLUDE ("index") FROM raw_pin'
PROJECT_COLUMNS = (
    f"SELECT ind, category, poster_name, follower_count FROM ({CLEAN_PIN})"
)
DERIVE_COLUMN = (
    f"SELECT *, {fn.coordinates('latitude', 'longitude')} AS coordinates FROM raw_geo"
)
DROP_COLUMNS = f"SELECT * EXCLUDE (latitude, longitude) FROM ({DERIVE_COLUMN})"
QUALIFY_JOIN_COLUMNS = f"""
SELECT p.ind, category, g.ind AS ind_geo, country FROM ({CLEAN_PIN}) p JOIN ({CLEAN_GEO}) g ON p.ind = g.ind"""
YEAR_RANGE_FILTER = (
    f'SELECT * FROM ({CLEAN_GEO}) WHERE year("timestamp") BETWEEN 2018 AND 2022'
)
EQUALITY_FILTER = f"""
SELECT ind, category, save_location FROM ({cleaned_pins("raw_pin", "downloaded")})
WHERE downloaded = 1 AND string_split(save_location, '/')[-1] = category"""

EXPAND_THOUSANDS = """SELECT "index", follower_count, replace(follower_count, 'k', '000') AS expanded FROM raw_pin"""
CAST_FOLLOWER_COUNT = f"""
SELECT "index", follower_count, {fn.followers("follower_count")} AS followers,
       {fn.true_followers("follower_count")} AS true_followers
FROM raw_pin"""
STRIP_SAVE_LOCATION = """
SELECT "index", save_location, replace(save_location, 'Local save in ', '') AS path FROM raw_pin"""
FORMAT_COORDINATES = (
    f"SELECT ind, latitude, longitude, coordinates FROM ({DERIVE_COLUMN})"
)
FULL_NAME = "SELECT ind, first_name, last_name, first_name || ' ' || last_name AS user_name FROM raw_user"
PARSE_TIMESTAMP = (
    f"""SELECT ind, "timestamp", {fn.instant('"timestamp"')} AS instant FROM raw_geo"""
)
EXTRACT_YEAR = f"SELECT ind, date_joined, {fn.year('date_joined')} AS join_year FROM ({CLEAN_USER})"
AGE_GROUP = f"""
SELECT ind, age, {fn.age_group("age")} AS age_group, {fn.age_group("age", strict=True)} AS strict_age_group
FROM raw_user"""
FORMAT_TIMESTAMP = f"""
SELECT ind, {fn.utc('g."timestamp"')} AS "timestamp", {fn.wire_time('g."timestamp"')} AS wire_time FROM source_geo g"""
PAYLOAD_TO_STRING = (
    "SELECT sequence_number, try(decode(data)) AS payload FROM stream_user"
)
DECODE_JSON = (
    f"SELECT * EXCLUDE (arrived_at, data, record) FROM {decoded_stream_sql(PIN)}"
)
FLATTEN_STRUCT = (
    f"SELECT * EXCLUDE (arrived_at, data, record) FROM {decoded_stream_sql(GEO)}"
)

DISTINCT_ROWS = f"SELECT DISTINCT * FROM ({CLEAN_USER})"
GROUP_COUNT = f"SELECT category, count(category) AS category_count FROM ({CLEAN_PIN}) GROUP BY category"
GROUP_MAX = f"SELECT category, max(follower_count) AS max_follower_count FROM ({CLEAN_PIN}) GROUP BY category"
GROUP_MEDIAN = f"""
SELECT category, count(follower_count) AS value_count, quantile_disc(follower_count, 0.5) AS median_follower_count
FROM ({CLEAN_PIN}) GROUP BY category"""
SORT_ASCENDING = (
    f'SELECT * FROM ({CLEAN_GEO}) ORDER BY country NULLS FIRST, "timestamp" NULLS FIRST'
)
SORT_DESCENDING = f"{PROJECT_COLUMNS} ORDER BY follower_count DESC NULLS LAST"

_MEDIA_COUNTS = f"SELECT is_image_or_video, category, count(category) AS category_count FROM ({CLEAN_PIN}) GROUP BY ALL"
WINDOW_MAX = f"""
SELECT *, max(category_count) OVER (PARTITION BY is_image_or_video) AS max_category_count FROM ({_MEDIA_COUNTS})"""
WINDOW_ROW_NUMBER = f"""
SELECT *, CAST(row_number() OVER (
    PARTITION BY is_image_or_video ORDER BY category_count DESC, category NULLS LAST) AS INTEGER) AS category_rank
FROM ({_MEDIA_COUNTS})"""
TOP_PER_GROUP = f"""
SELECT poster_name, category, count(category) AS category_count FROM ({CLEAN_PIN}) GROUP BY poster_name, category
QUALIFY row_number() OVER (PARTITION BY poster_name ORDER BY category_count DESC, category NULLS LAST) = 1"""
TOP_PER_GROUP_WITH_TIES = f"""
SELECT DISTINCT category, poster_name, follower_count FROM ({CLEAN_PIN})
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY category)"""
