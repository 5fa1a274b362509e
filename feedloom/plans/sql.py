"""Independent DuckDB reference queries for each job's output, run against a data directory's tables."""

from __future__ import annotations

from feedloom.entities import GEO, PIN
from feedloom.functions import sql as fn
from feedloom.operators.sql import (
    CLEAN_GEO,
    CLEAN_PIN,
    CLEAN_USER,
    cleaned_locations,
    cleaned_pins,
    cleaned_users,
)
from feedloom.sources.sql import decoded_topic_sql

_SOURCE_PINS = cleaned_pins("source_pin", "downloaded")
_SOURCE_LOCATIONS = cleaned_locations(
    "source_geo", time=lambda col: f"date_trunc('second', {fn.utc(col)})"
)
_SOURCE_USERS = cleaned_users(
    "source_user", time=lambda col: f"date_trunc('second', {fn.utc(col)})"
)

BATCH_PATH_END_TO_END = f"""
SELECT DISTINCT country, poster_name, follower_count
FROM ({_SOURCE_PINS}) JOIN ({_SOURCE_LOCATIONS}) USING (ind) JOIN ({_SOURCE_USERS}) USING (ind)
QUALIFY follower_count = max(follower_count) OVER (PARTITION BY country)"""

STREAM_PATH_END_TO_END = f"""
SELECT 'pin' AS entity, * FROM ({_SOURCE_PINS})
UNION ALL BY NAME SELECT 'geo' AS entity, * FROM ({_SOURCE_LOCATIONS})
UNION ALL BY NAME SELECT 'user' AS entity, * FROM ({_SOURCE_USERS})"""

INCREMENTAL_GEO_MERGE = f"""
SELECT ind, country, coordinates, "timestamp", {fn.year('"timestamp"')} AS post_year,
       if(count(arrived_at) = count(*), CAST(min(arrived_at) AS DATE), NULL) AS first_loaded
FROM ({CLEAN_GEO} UNION ALL BY NAME {cleaned_locations(decoded_topic_sql(GEO), "arrived_at")})
WHERE ind IS NOT NULL GROUP BY ind, country, coordinates, "timestamp" """

INCREMENTAL_REPORT_UPDATE = f"""
SELECT country, category, count(category) AS category_count,
       count(category) FILTER (p.topic IS NOT NULL OR g.topic IS NOT NULL) AS added_count
FROM ({CLEAN_PIN} UNION ALL BY NAME {cleaned_pins(decoded_topic_sql(PIN), "topic")}) p
JOIN ({CLEAN_GEO} UNION ALL BY NAME {cleaned_locations(decoded_topic_sql(GEO), "topic")}) g USING (ind)
GROUP BY country, category"""

SOURCE_SNAPSHOT_SYNC = f"""
WITH held AS (SELECT DISTINCT * FROM ({CLEAN_USER}) WHERE ind IS NOT NULL),
wanted AS (SELECT DISTINCT * FROM ({cleaned_users("source_user", time=fn.utc)})),
changes AS (
    SELECT ind, true AS removed FROM (FROM held EXCEPT FROM wanted)
    UNION ALL SELECT ind, false FROM (FROM wanted EXCEPT FROM held)
)
SELECT ind,
       CASE WHEN ind NOT IN (SELECT ind FROM held) THEN 'insert'
            WHEN ind NOT IN (SELECT ind FROM wanted) THEN 'delete' ELSE 'update' END AS action,
       count(*) FILTER (removed) AS rows_removed, count(*) FILTER (NOT removed) AS rows_added
FROM changes GROUP BY ind"""
