"""The three entities that make up a post: pin (content), geo (location and time) and user (author)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Name of the post key column in cleaned records.
KEY = "ind"

# Topic and stream names are derived from the feed name.
DEFAULT_FEED = "feed"

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


@dataclass(frozen=True)
class Entity:
    """A record type and its columns as declared in the source database."""

    name: str
    key: str
    fields: tuple[tuple[str, DataType], ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def time_columns(self) -> list[str]:
        return [name for name, dtype in self.fields if dtype == TIME]

    @property
    def declared_schema(self) -> StructType:
        """Schema of the source database table."""
        return self._schema({})

    @property
    def wire_schema(self) -> StructType:
        """Schema of the record in a message, with timestamps serialised as strings."""
        return self._schema({TIME: TEXT})

    @property
    def landed_schema(self) -> StructType:
        """Schema of the landed files, with the types that JSON schema inference would produce."""
        return self._schema({TIME: TEXT, INT: BIGINT})

    def topic(self, feed: str = DEFAULT_FEED) -> str:
        return f"{feed}.{self.name}"

    def stream(self, feed: str = DEFAULT_FEED) -> str:
        return f"streaming-{feed}-{self.name}"

    def _schema(self, type_overrides: Mapping[DataType, DataType]) -> StructType:
        return StructType(
            [
                StructField(name, type_overrides.get(dtype, dtype))
                for name, dtype in self.fields
            ]
        )


PIN = Entity(
    name="pin",
    key="index",
    fields=(
        ("index", BIGINT),
        ("unique_id", TEXT),
        ("title", TEXT),
        ("description", TEXT),
        ("poster_name", TEXT),
        ("follower_count", TEXT),
        ("tag_list", TEXT),
        ("is_image_or_video", TEXT),
        ("image_src", TEXT),
        ("downloaded", INT),
        ("save_location", TEXT),
        ("category", TEXT),
    ),
    required=("index", "unique_id"),
)

GEO = Entity(
    name="geo",
    key="ind",
    fields=(
        ("ind", BIGINT),
        ("timestamp", TIME),
        ("latitude", DOUBLE),
        ("longitude", DOUBLE),
        ("country", TEXT),
    ),
    required=("ind",),
)

USER = Entity(
    name="user",
    key="ind",
    fields=(
        ("ind", BIGINT),
        ("first_name", TEXT),
        ("last_name", TEXT),
        ("age", INT),
        ("date_joined", TIME),
    ),
    required=("ind",),
)

ENTITIES = (PIN, GEO, USER)
