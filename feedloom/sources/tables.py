"""Catalog tables with a configurable storage format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import files
from feedloom.functions.times import utc_year
from feedloom.workspace import new_folder

YEAR_COLUMN = "post_year"


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under one directory and registered in the catalog as `<prefix><table>`.

    A prefix that ends in a dot names an existing database.
    """

    root: str
    prefix: str = ""
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty warehouse in the shared directory, with a unique table name prefix."""
        root = new_folder(spark, label)
        return cls(root, prefix=f"{root.rpartition('/')[2]}_")

    def name(self, table: str) -> str:
        return f"{self.prefix}{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the entire table with `df`. The write is idempotent."""
        location = files.qualify_path(df.sparkSession, self.location(table))
        writer = df.write.options(
            **self.options, path=location, partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self.name(table), self.format, "overwrite", list(partition_by) or None
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table by name, refreshing it to pick up streaming appends since the last read."""
        spark.catalog.refreshTable(self.name(table))
        return spark.table(self.name(table))

    def read_location(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table by path, for sessions that do not share the catalog."""
        return spark.read.load(self.location(table), self.format, **self.options)


def with_post_year(locations: DataFrame) -> DataFrame:
    """Add the year partition column used by stored location tables."""
    return locations.withColumn(YEAR_COLUMN, utc_year(F.col("timestamp")))


def filter_year_partitions(df: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Filter a year-partitioned table to an inclusive range of years, pruning all other partitions."""
    return df.filter(F.col(YEAR_COLUMN).between(start_year, end_year)).drop(YEAR_COLUMN)
