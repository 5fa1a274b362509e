"""Connector-agnostic configuration for Spark sources and sinks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format and its options. `path` is None for connectors without one, such as brokers."""

    format: str
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    schema: StructType | str | None = None

    def named(self, name: str) -> Endpoint:
        """Return the endpoint for a topic or stream: append `name` to any path and substitute `{name}` in options."""
        options = {
            option: value.replace("{name}", name)
            for option, value in self.options.items()
        }
        return replace(self, path=self.path and f"{self.path}/{name}", options=options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.load(
            self.path, self.format, self.schema, **self.options
        )

    def append(self, df: DataFrame) -> None:
        df.write.save(self.path, self.format, "append", **self.options)
