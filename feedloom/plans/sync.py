"""Sync a stored table with a snapshot of its source and log the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.operators.joins import drop_null_keys
from feedloom.sources.generations import GenerationStore

_KEPT = "kept"
_ADDED = "added"
_REMOVED = "removed"


class SyncedTable:
    """A table of distinct cleaned rows per post key.

    Each generation labels every row as kept, added or removed. Both the table and its change log are
    derived from those labels, so they stay consistent even if a run is interrupted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._rows = GenerationStore(spark, f"{root}/rows")
        self._log = GenerationStore(spark, f"{root}/change_log")

    def create(self, df: DataFrame) -> None:
        self._rows.commit(
            0,
            drop_null_keys(df).distinct().withColumn("change", F.lit(_KEPT)),
            ["change"],
        )

    def read(self) -> DataFrame:
        return self._rows.latest().filter(F.col("change") != _REMOVED).drop("change")

    def change_log(self) -> DataFrame:
        """Return the changes from all runs so far."""
        return self._log.all()

    def sync(self, snapshot_df: DataFrame) -> DataFrame:
        """Insert, update and delete keys so the table matches `snapshot_df`, and return this run's changes."""
        generation = self._rows.next_number()
        if generation > 1:
            self._write_log(generation - 1)
        staged_df = self._rows.stage(
            generation,
            _diff_snapshot(self.read(), drop_null_keys(snapshot_df)),
            ["change"],
        )
        if staged_df.filter(F.col("change") != _KEPT).isEmpty():
            return _summarise_changes(staged_df.limit(0))
        self._rows.publish(generation, staged_df.schema)
        return self._write_log(generation)

    def _write_log(self, generation: int) -> DataFrame:
        self._log.commit(generation, _summarise_changes(self._rows.read(generation)))
        return self._log.read(generation)


def _diff_snapshot(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    combined_df = stored_df.withColumn("old", F.lit(True)).unionByName(
        snapshot_df.withColumn("old", F.lit(False))
    )
    change_type = (
        F.when(F.bool_and("old"), _REMOVED)
        .when(F.bool_or("old"), _KEPT)
        .otherwise(_ADDED)
    )
    return combined_df.groupBy(*stored_df.columns).agg(change_type.alias("change"))


def _summarise_changes(diff_df: DataFrame) -> DataFrame:
    removed_count, added_count = (
        F.count_if(F.col("change") == change_type) for change_type in (_REMOVED, _ADDED)
    )
    action = (
        F.when(added_count == F.count("*"), "insert")
        .when(removed_count == F.count("*"), "delete")
        .otherwise("update")
    )
    return (
        diff_df.groupBy(KEY)
        .agg(
            action.alias("action"),
            removed_count.alias("rows_removed"),
            added_count.alias("rows_added"),
        )
        .filter("rows_removed + rows_added > 0")
    )
