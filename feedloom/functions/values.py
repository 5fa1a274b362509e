"""Expressions that parse and clean individual values. None of them raises on malformed input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that the site writes for missing values.
NULL_SENTINELS = ("User Info Error",)
# Prefix that the site adds to a saved image's path.
SAVE_LOCATION_PREFIX = "Local save in "
# Separator between latitude and longitude.
COORDINATE_SEPARATOR = " , "
# Inclusive age bands; ages above the last band form an additional open-ended group.
AGE_BANDS = ((18, 24), (25, 35), (36, 50))

_NUMBER = r"^ *[+-]?[0-9]+(?:\.[0-9]*)?"
_PLAIN_NUMBER = _NUMBER + r" *\z"
_SCALED_NUMBER = _NUMBER + r"[kKmM]? *\z"
# Match padding only from its first space, so long runs of spaces take linear time.
_PADDED_COMMA = "(?:(?<! ) ++)?, *"


def expand_thousands(text: Column) -> Column:
    """Replace every lowercase `k` with three zeros, so `25k` becomes `25000`."""
    return F.replace(text, F.lit("k"), F.lit("000"))


def parse_int(text: Column) -> Column:
    """Parse `text` as a 32-bit integer, truncating any fraction. Return null if it is invalid or out of range."""
    return F.when(
        text.rlike(_PLAIN_NUMBER), F.substring_index(text, ".", 1).try_cast("int")
    )


def followers(text: Column) -> Column:
    """Parse a follower count using the standard report rules: `25k` is 25000, `1.5k` is 1, `2M` is null."""
    return parse_int(expand_thousands(text))


def true_followers(text: Column) -> Column:
    """Parse a follower count with `k` and `M` as multipliers: `1.5k` is 1500 and `2M` is 2000000.

    The decimal point is shifted within the string, so the result is exact over the full 64-bit range.
    """
    number = F.btrim(text, F.lit(" kKmM"))
    integer, fraction = (
        F.split_part(number, F.lit("."), F.lit(part)) for part in (1, 2)
    )
    exponent = (
        F.when(F.lower(text).contains("k"), 3)
        .when(F.lower(text).contains("m"), 6)
        .otherwise(0)
    )
    return F.when(
        text.rlike(_SCALED_NUMBER),
        F.concat(integer, F.rpad(fraction, exponent, "0")).try_cast("bigint"),
    )


def bare_save_location(text: Column) -> Column:
    """Remove every occurrence of `SAVE_LOCATION_PREFIX` from a save location."""
    return F.replace(text, F.lit(SAVE_LOCATION_PREFIX), F.lit(""))


def coordinates(latitude: Column, longitude: Column) -> Column:
    """Concatenate latitude and longitude into one string. Return null if either is null."""
    return F.concat(
        latitude.cast("string"), F.lit(COORDINATE_SEPARATOR), longitude.cast("string")
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return true if both values are in range, false if either is out of range, and null otherwise."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def full_name(first: Column, last: Column) -> Column:
    """Concatenate the first and last names with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)


def age_band_labels(bands: Sequence[tuple[int, int]] = AGE_BANDS) -> list[str]:
    """Return the age group labels, youngest first: by default `18-24`, `25-35`, `36-50` and `50+`."""
    return [*(f"{low}-{high}" for low, high in bands), f"{bands[-1][1]}+"]


def age_group(
    age: Column, bands: Sequence[tuple[int, int]] = AGE_BANDS, strict: bool = False
) -> Column:
    """Return the label of the band that contains `age`.

    Ages outside every band fall back to the oldest group, including minors and null ages. With
    `strict`, those two cases return null instead.
    """
    *labels, oldest_label = age_band_labels(bands)
    fallback = (
        F.when(age > bands[-1][1], oldest_label) if strict else F.lit(oldest_label)
    )
    return F.coalesce(
        *(F.when(age.between(*band), label) for band, label in zip(bands, labels)),
        fallback,
    )


def tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, trimmed, non-empty tags."""
    # Splitting on a plain comma needs no regex, and most lists have no padding.
    has_padding = tag_list.contains(" ,") | tag_list.contains(", ")
    normalised = F.when(
        has_padding, F.regexp_replace(tag_list, _PADDED_COMMA, ",")
    ).otherwise(tag_list)
    return F.array_remove(F.array_distinct(F.split(F.trim(normalised), ",")), "")
