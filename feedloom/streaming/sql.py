"""DuckDB reference queries that independently compute each streaming job's final result from a data directory."""

from __future__ import annotations

from feedloom.entities import ENTITIES, GEO, PIN, TEXT, TIME, USER, Entity
from feedloom.functions import sql as fn
from feedloom.operators.sql import (
    CLEAN_PIN,
    cleaned_locations,
    cleaned_pins,
    cleaned_users,
    decoded_stream_sql,
)

STREAM_SOURCE = (
    f"SELECT * REPLACE ({fn.utc('arrived_at')} AS arrived_at) FROM stream_geo"
)
STREAM_CLEAN_PIN = cleaned_pins(decoded_stream_sql(PIN), "downloaded")
STREAM_CLEAN_GEO = cleaned_locations(decoded_stream_sql(GEO))
STREAM_CLEAN_USER = cleaned_users(decoded_stream_sql(USER))

STREAM_TABLE_SINK = f"""
SELECT 'pin' AS entity, * FROM ({STREAM_CLEAN_PIN})
UNION ALL BY NAME SELECT 'geo' AS entity, * FROM ({STREAM_CLEAN_GEO})
UNION ALL BY NAME SELECT 'user' AS entity, * FROM ({STREAM_CLEAN_USER})"""

_STREAMS = f"""
WITH pins AS ({cleaned_pins(decoded_stream_sql(PIN), "downloaded, sequence_number, arrived_at")}),
places AS ({cleaned_locations(decoded_stream_sql(GEO), "sequence_number, arrived_at")}),
users AS ({cleaned_users(decoded_stream_sql(USER), "sequence_number, arrived_at")})"""
_NEAR_THE_PIN = (
    "BETWEEN p.arrived_at - INTERVAL 1 HOUR AND p.arrived_at + INTERVAL 1 HOUR"
)


def _rejected_records_sql(entity: Entity) -> str:
    missing_required = " OR ".join(f'"{name}" IS NULL' for name in entity.required)
    has_bad_value = " OR ".join(
        f"""({fn.nullify_sentinel(fn.extract_json_field("record", name, "VARCHAR"))} IS NOT NULL
            AND {fn.instant(f'"{name}"') if data_type == TIME else name} IS NULL)"""
        for name, data_type in entity.fields
        if data_type != TEXT and name != entity.key
    )
    return f"""SELECT '{entity.name}' AS entity, sequence_number, arrived_at,
        CASE WHEN record IS NULL THEN 'not_object' WHEN {missing_required} THEN 'missing_required'
             WHEN {has_bad_value} THEN 'bad_value' END AS reason,
        CAST(octet_length(data) AS INTEGER) AS byte_count
        FROM {decoded_stream_sql(entity)} WHERE reason IS NOT NULL"""


STREAM_PAYLOAD_QUARANTINE = " UNION ALL ".join(map(_rejected_records_sql, ENTITIES))

STREAM_DEDUPE_PINS = (
    f"SELECT DISTINCT * FROM ({STREAM_CLEAN_PIN}) WHERE ind IS NOT NULL"
)

STREAM_UPSERT_LATEST_PIN = f"""{_STREAMS}
SELECT *, count(*) OVER (PARTITION BY ind) AS delivery_count FROM pins WHERE ind IS NOT NULL
QUALIFY sequence_number = max(sequence_number) OVER (PARTITION BY ind)"""

STREAM_JOIN_POSTS = f"""{_STREAMS}
SELECT p.sequence_number AS pin_sequence, g.sequence_number AS geo_sequence, u.sequence_number AS user_sequence,
       p.ind, poster_name, category, follower_count, country, "timestamp", user_name, age
FROM pins p
JOIN places g ON g.ind = p.ind AND g.arrived_at {_NEAR_THE_PIN}
JOIN users u ON u.ind = p.ind AND u.arrived_at {_NEAR_THE_PIN}"""

STREAM_UNMATCHED_PINS = f"""{_STREAMS}
SELECT sequence_number, ind, arrived_at FROM pins p
WHERE ind IS NOT NULL AND NOT EXISTS (SELECT 1 FROM places g WHERE g.ind = p.ind AND g.arrived_at {_NEAR_THE_PIN})"""

STREAM_CATEGORY_COUNTS_BY_COUNTRY = f"""{_STREAMS}
SELECT country, category, count(DISTINCT ind) AS post_count FROM pins JOIN places USING (ind) GROUP BY ALL"""

STREAM_TOP_POSTERS_BY_CATEGORY = f"""{_STREAMS}
SELECT *, CAST(row_number() OVER (
    PARTITION BY category ORDER BY follower_count DESC, poster_name) AS INTEGER) AS poster_rank
FROM (SELECT category, poster_name, max(follower_count) AS follower_count FROM pins GROUP BY category, poster_name)
WHERE category IS NOT NULL AND poster_name IS NOT NULL AND follower_count IS NOT NULL QUALIFY poster_rank <= 10"""

STREAM_LATE_POSTS_BY_DAY = f"""{_STREAMS}
SELECT CAST("timestamp" AS DATE) AS post_date, country,
       count(*) FILTER (abs(epoch_us(arrived_at) - epoch_us("timestamp")) <= 3600000000) AS on_time_count,
       count(*) FILTER (arrived_at > "timestamp" + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (arrived_at < "timestamp" - INTERVAL 1 HOUR) AS future_count
FROM places WHERE "timestamp" IS NOT NULL GROUP BY 1, 2"""

STREAM_ENRICH_POSTER_HISTORY = f"""{_STREAMS}, landed AS ({CLEAN_PIN})
SELECT sequence_number, ind, poster_name, category,
       (SELECT count(DISTINCT l.ind) FROM landed l WHERE l.poster_name = p.poster_name) AS landed_posts,
       (SELECT count(DISTINCT l.ind) FROM landed l WHERE l.poster_name = p.poster_name AND l.category = p.category)
           AS landed_in_category,
       EXISTS (SELECT 1 FROM landed l WHERE l.ind = p.ind) AS already_landed
FROM pins p"""

STREAM_TRENDING_CATEGORIES = f"""{_STREAMS},
windows AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, arrived_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, category
    FROM pins WHERE category IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, category, count(*) AS record_count,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, category) AS INTEGER) AS category_rank
FROM windows GROUP BY window_start, category QUALIFY category_rank <= 3"""

STREAM_POSTER_SESSIONS = f"""{_STREAMS},
marked AS (
    SELECT poster_name, arrived_at,
           arrived_at - to_minutes(30) > lag(arrived_at) OVER (PARTITION BY poster_name ORDER BY arrived_at) AS opens
    FROM pins WHERE poster_name IS NOT NULL
)
SELECT poster_name, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS record_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY poster_name ORDER BY arrived_at) AS number FROM marked)
GROUP BY poster_name, number"""
