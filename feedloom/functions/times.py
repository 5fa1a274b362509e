"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_NAIVE_TIMESTAMP = rf"^{_DATE}(?:{_TIME})?\z"
_ZONED_TIMESTAMP = rf"^{_DATE}{_TIME}(?:Z|[+-]\d\d(?::?\d\d)?)\z"
# Spark only parses a time zone after the seconds field, so shorter strings are padded from this template.
_MIDNIGHT_FORMAT = "yyyy-MM-dd 00:00:00"
_SECONDS_OFFSET = len("yyyy-MM-dd HH:mm:")
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime, assuming UTC if it has no offset. Return null for any other input.

    Spark's own cast is too lenient: it parses `2020` as 1 January and `12:30` as a time on the current date.
    """
    utc_text = F.concat(
        text,
        F.substring(F.lit(_MIDNIGHT_FORMAT), F.length(text) + 1, len(_MIDNIGHT_FORMAT)),
        F.lit("Z"),
    )
    # Time zone parsing dominates the cost, so skip it in a UTC session. Spark evaluates this condition once.
    naive_input = F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text).otherwise(
        utc_text
    )
    has_seconds = F.substring(text, _SECONDS_OFFSET, 1) == ":"
    zoned_input = F.when(has_seconds, text).otherwise(
        F.overlay(text, F.lit(":00"), _SECONDS_OFFSET, 0)
    )
    return F.try_to_timestamp(
        F.when(text.rlike(_NAIVE_TIMESTAMP), naive_input).when(
            text.rlike(_ZONED_TIMESTAMP), zoned_input
        )
    )


def format_timestamp(instant: Column) -> Column:
    """Format a timestamp for messages as `yyyy-MM-dd HH:mm:ss` in UTC, without fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY))


def utc_year(instant: Column) -> Column:
    return F.year(utc_date(instant))


def in_year_range(instant: Column, start_year: int, end_year: int) -> Column:
    """Check whether a timestamp is in an inclusive year range, in a form that supports predicate pushdown."""
    start, end = (
        F.lit(f"{year:04d}-01-01 00:00:00Z").cast("timestamp")
        for year in (start_year, end_year + 1)
    )
    return (instant >= start) & (instant < end)
