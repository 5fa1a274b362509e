"""DuckDB SQL equivalents of the column expressions, used to build the reference SQL that verifies the queries."""

from __future__ import annotations

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?"
_TZ_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"


def nullify_sentinel(text: str) -> str:
    return f"nullif({text}, 'User Info Error')"


def followers(text: str) -> str:
    return rf"TRY_CAST(regexp_extract(replace({text}, 'k', '000'), '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INTEGER)"


def true_followers(text: str) -> str:
    pattern = r"'^ *([+-]?\d+(\.\d*)?)([kKmM]?) *$'"
    number = f"TRY_CAST(regexp_extract({text}, {pattern}, 1) AS DECIMAL(30, 10))"
    multiplier = f"CASE lower(regexp_extract({text}, {pattern}, 3)) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END"
    return f"TRY_CAST(trunc({number} * {multiplier}) AS BIGINT)"


def utc(zoned: str) -> str:
    return f"make_timestamp(epoch_us({zoned}))"


def instant(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{_DATE}({_TIME})?') THEN TRY_CAST({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{_DATE}{_TIME}{_TZ_OFFSET}') THEN {utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")} END"""


def year(timestamp: str) -> str:
    return f"CAST(year({timestamp}) AS INTEGER)"


def wire_time(zoned: str) -> str:
    return f"strftime({utc(zoned)}, '%Y-%m-%d %H:%M:%S')"


def format_double(number: str) -> str:
    """Format a double as Spark does, using scientific notation for non-zero magnitudes outside [1e-3, 1e7)."""
    digits = f"trim(regexp_replace(split_part(CAST({number} AS VARCHAR), 'e', 1), '[-.]', '', 'g'), '0')"
    exponent = f"CAST(split_part(printf('%.15e', {number}), 'e', 2) AS INTEGER)"
    return f"""CASE WHEN {number} = 0 OR (abs({number}) >= 0.001 AND abs({number}) < 1e7) THEN CAST({number} AS VARCHAR)
        ELSE if({number} < 0, '-', '') || left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0')
             || 'E' || {exponent} END"""


def coordinates(latitude: str, longitude: str) -> str:
    return f"({format_double(latitude)}) || ' , ' || ({format_double(longitude)})"


def age_group(age: str, strict: bool = False) -> str:
    fallback = f"WHEN {age} > 50 THEN '50+'" if strict else "ELSE '50+'"
    return f"""CASE WHEN {age} >= 18 AND {age} < 25 THEN '18-24' WHEN {age} >= 25 AND {age} < 36 THEN '25-35'
        WHEN {age} >= 36 AND {age} < 51 THEN '36-50' {fallback} END"""


def parse_tags(tag_list: str) -> str:
    return f"list_distinct([trim(piece, ' ') FOR piece IN string_split({tag_list}, ',') IF trim(piece, ' ') <> ''])"


def parse_json_object(text: str) -> str:
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def extract_json_field(record: str, name: str, sql_type: str) -> str:
    """Extract a JSON field as `VARCHAR`, `INTEGER`, `BIGINT` or `DOUBLE`, or null on a type mismatch or overflow."""
    text = f"json_extract_string({record}, '$.{name}')"
    if sql_type == "VARCHAR":
        return text
    allowed_types = (
        "'BIGINT', 'UBIGINT', 'DOUBLE'"
        if sql_type == "DOUBLE"
        else "'BIGINT', 'UBIGINT'"
    )
    return f"CASE WHEN json_type({record}, '$.{name}') IN ({allowed_types}) THEN TRY_CAST({text} AS {sql_type}) END"
