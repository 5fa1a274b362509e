"""Independent DuckDB SQL reference queries for each quality check, run on a data directory's tables."""

from __future__ import annotations

from collections.abc import Callable

from feedloom.entities import ENTITIES, GEO, PIN, TEXT, USER, Entity
from feedloom.functions import sql as fn
from feedloom.operators.sql import (
    cleaned_locations,
    cleaned_pins,
    cleaned_users,
    decoded_stream_sql,
)
from feedloom.sources.sql import TOPIC_RECORDS


def _union_all_entities(build_query: Callable[[Entity], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{entity.name}' AS entity, * FROM ({build_query(entity)})"
        for entity in ENTITIES
    )


def _profile_sql(entity: Entity) -> str:
    def column_profile_sql(name: str, text_expr: str) -> str:
        return f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count("{name}") AS null_count,
            count(*) FILTER ({text_expr} = 'User Info Error') AS marker_count, count(*) FILTER ({text_expr} = '') AS empty_count,
            count(DISTINCT "{name}") AS distinct_count, CAST(max(length({text_expr})) AS INTEGER) AS max_length
            FROM raw_{entity.name}"""

    return " UNION ALL ".join(
        column_profile_sql(
            field.name,
            f'"{field.name}"' if field.dataType == TEXT else "CAST(NULL AS VARCHAR)",
        )
        for field in entity.landed_schema
    )


def _conflicts_sql(entity: Entity) -> str:
    diff_exprs = ", ".join(
        f"""if(count(DISTINCT ["{name}"]) > 1, '{name}', NULL)"""
        for name in sorted(entity.columns)
    )
    return f"""SELECT "{entity.key}" AS ind, count(*) AS row_count, count(DISTINCT landed) AS version_count,
        concat_ws(',', {diff_exprs}) AS differing_columns
        FROM raw_{entity.name} landed WHERE "{entity.key}" IS NOT NULL GROUP BY 1 HAVING version_count > 1"""


def _rows_per_key_sql(table_prefix: str, entity: Entity) -> str:
    key = f'"{entity.key}"'
    return f"(SELECT {key} AS ind, count(*) AS n FROM {table_prefix}_{entity.name} WHERE {key} IS NOT NULL GROUP BY 1)"


def _reconciliation_sql(entity: Entity) -> str:
    return f"""SELECT ind, coalesce(s.n, 0) AS source_rows, coalesce(r.n, 0) AS landed_rows,
        CASE WHEN r.n IS NULL THEN 'never_landed' WHEN s.n IS NULL THEN 'not_in_source'
             WHEN r.n > s.n THEN 'too_many' ELSE 'too_few' END AS status
        FROM {_rows_per_key_sql("source", entity)} s FULL JOIN {_rows_per_key_sql("raw", entity)} r USING (ind)
        WHERE s.n IS DISTINCT FROM r.n"""


def _parity_sql(entity: Entity) -> str:
    cleaning_sql = {PIN: cleaned_pins, GEO: cleaned_locations, USER: cleaned_users}[
        entity
    ]
    return f"""WITH landed AS (SELECT DISTINCT * FROM ({cleaning_sql(f"raw_{entity.name}")})),
        live AS (SELECT DISTINCT * FROM ({cleaning_sql(decoded_stream_sql(entity))}))
        SELECT ind, b.n AS batch_versions, s.n AS stream_versions, coalesce(c.n, 0) AS shared_versions,
               b.n = s.n AND b.n = shared_versions AS agrees
        FROM (SELECT ind, count(*) AS n FROM landed GROUP BY ind) b
        JOIN (SELECT ind, count(*) AS n FROM live GROUP BY ind) s USING (ind)
        LEFT JOIN (SELECT ind, count(*) AS n FROM (FROM landed INTERSECT FROM live) GROUP BY ind) c USING (ind)"""


def _arrival_gaps_sql(partner: Entity) -> str:
    return f"""SELECT '{partner.name}' AS partner,
            list_min([m FOR m IN [1, 10, 60, 360, 1440, 10080] IF gap <= m * 60000000::BIGINT]) AS within_minutes
        FROM (
            SELECT min(abs(epoch_us(p.arrived_at) - epoch_us(o.arrived_at))) AS gap
            FROM (SELECT *, row_number() OVER () AS pin_row FROM {decoded_stream_sql(PIN)}) p
            LEFT JOIN {decoded_stream_sql(partner)} o ON o.ind = p."index"
            WHERE p."index" IS NOT NULL GROUP BY p.pin_row
        )"""


RAW_COLUMN_PROFILE = _union_all_entities(_profile_sql)
CONFLICTING_KEYS = _union_all_entities(_conflicts_sql)
DELIVERY_RECONCILIATION = _union_all_entities(_reconciliation_sql)
BATCH_STREAM_PARITY = _union_all_entities(_parity_sql)

STREAM_ARRIVAL_GAPS = f"""
WITH gaps AS ({_arrival_gaps_sql(GEO)} UNION ALL {_arrival_gaps_sql(USER)})
SELECT partner, within_minutes, count(*) AS pin_records,
       (SELECT nullif(count(*) FILTER (o.within_minutes <= g.within_minutes), 0) / count(*)
        FROM gaps o WHERE o.partner = g.partner) AS joined_share
FROM gaps g GROUP BY partner, within_minutes"""

JOIN_FANOUT_AUDIT = f"""
SELECT *, key_count * pin_rows * geo_rows AS pin_geo_rows, key_count * pin_rows * geo_rows * user_rows AS joined_rows
FROM (
    SELECT coalesce(p.n, 0) AS pin_rows, coalesce(g.n, 0) AS geo_rows, coalesce(u.n, 0) AS user_rows,
           count(*) AS key_count
    FROM {_rows_per_key_sql("raw", PIN)} p
    FULL JOIN {_rows_per_key_sql("raw", GEO)} g USING (ind) FULL JOIN {_rows_per_key_sql("raw", USER)} u USING (ind)
    GROUP BY ALL
)"""

RAW_RECORD_VALIDATION = f"""
SELECT entity, ind, problem, count(*) AS row_count
FROM (
    SELECT 'pin' AS entity, "index" AS ind, unnest([
        if("index" IS NULL, 'missing_key', NULL),
        if({fn.nullify_sentinel("follower_count")} IS NOT NULL AND {fn.followers("follower_count")} IS NULL,
           'unreadable_followers', NULL)]) AS problem
    FROM raw_pin
    UNION ALL
    SELECT 'geo', ind, unnest([
        if(ind IS NULL, 'missing_key', NULL),
        if({fn.nullify_sentinel('"timestamp"')} IS NOT NULL AND {fn.instant('"timestamp"')} IS NULL, 'unreadable_time', NULL),
        if(abs(latitude) > 90 OR abs(longitude) > 180, 'bad_coordinates', NULL)])
    FROM raw_geo
    UNION ALL
    SELECT 'user', ind, unnest([
        if(ind IS NULL, 'missing_key', NULL),
        if({fn.nullify_sentinel("date_joined")} IS NOT NULL AND {fn.instant("date_joined")} IS NULL, 'unreadable_time', NULL),
        if(age >= 18, NULL, 'unbanded_age')])
    FROM raw_user
)
WHERE problem IS NOT NULL GROUP BY ALL"""

_IS_DECLARED_FIELD = " OR ".join(
    f"(topic = '{entity.topic()}' AND field_name IN {tuple(entity.columns)})"
    for entity in ENTITIES
)
TOPIC_SCHEMA_DRIFT = f"""
SELECT *, {_IS_DECLARED_FIELD} AS declared
FROM (
    SELECT topic, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(field.type) END AS json_type,
           count(*) AS record_count, min(arrived_at) AS first_seen
    FROM ({TOPIC_RECORDS}) records, json_each(records.record) field GROUP BY ALL
)"""
