"""Independent DuckDB SQL reference queries for the sources, run over a data directory's tables."""

from __future__ import annotations

from feedloom.entities import Entity
from feedloom.functions import sql as fn
from feedloom.operators.sql import CLEAN_GEO, YEAR_RANGE_FILTER, decoded

TOPIC_RECORDS = f"""
SELECT topic, arrived_at, element -> '$.value' AS record
FROM (
    SELECT topic, {fn.utc("arrived_at")} AS arrived_at,
           unnest(json_extract({fn.parse_json_object("body")}, '$.records[*]')) AS element
    FROM topic_messages WHERE topic IN ('feed.pin', 'feed.geo', 'feed.user')
)
WHERE json_type(element, '$.value') = 'OBJECT'"""


def decoded_topic_sql(entity: Entity) -> str:
    """Return SQL that decodes the records on an entity's topic."""
    return decoded(entity, f"({TOPIC_RECORDS} AND topic = '{entity.topic()}')")


STORED_TABLE_SCAN = YEAR_RANGE_FILTER
TABLE_SCAN = f"""SELECT *, {fn.year('"timestamp"')} AS post_year FROM ({CLEAN_GEO})"""
