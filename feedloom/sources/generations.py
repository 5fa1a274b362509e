"""Versioned Parquet directories for jobs that update a table incrementally and may be interrupted.

Plain Parquet has no transactions, so each update writes its own directory (a generation), which becomes
visible only once it has a commit marker. Readers never see partial writes, and retries are idempotent.
A job reads either the `latest` generation as a snapshot of the table or the union of `all` generations.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedloom import files

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class GenerationStore:
    """A versioned table. If `kept` is set, `fold` retains only that many of the generations this instance wrote."""

    spark: SparkSession
    root: str
    kept: int | None = None
    _folded: list[int] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def path(self, generation: int | str) -> str:
        return f"{self.root}/generation={generation}"

    def has(self, generation: int) -> bool:
        return files.exists(self.spark, self._marker(generation))

    def numbers(self) -> list[int]:
        """Return the committed generation numbers, oldest first."""
        markers = files.glob_paths(self.spark, self._marker("*"))
        return sorted(
            int(marker.split("/")[-2].partition("=")[2]) for marker in markers
        )

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def stage(
        self, generation: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a generation without committing it, and return its rows for validation."""
        if self.has(generation):
            raise FileExistsError(f"{self.path(generation)} is already committed")
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(generation), "overwrite", list(partition_by) or None)
        return self._rows(df.schema, [generation])

    def publish(self, generation: int, schema: StructType, note: Any = None) -> None:
        """Commit a staged generation. The marker stores the schema, as an empty directory has none to infer."""
        files.write_text(
            self.spark,
            self._marker(generation),
            json.dumps({"schema": schema.jsonValue(), "note": note}),
        )

    def commit(
        self,
        generation: int,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        note: Any = None,
    ) -> None:
        """Stage and publish a generation, unless it is already committed."""
        if not self.has(generation):
            self.publish(
                generation, self.stage(generation, df, partition_by).schema, note
            )

    def fold(
        self,
        generation: int,
        increment_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `combine` to the union of `increment_df` and the previous generation, and commit the result."""
        if self.has(generation):
            return
        union_df = (
            increment_df.unionByName(
                self.read(generation - 1).select(*increment_df.columns)
            )
            if generation
            else increment_df
        )
        self.commit(generation, combine(union_df))
        self._folded.append(generation)
        while self.kept and len(self._folded) > self.kept:
            fs, expired_path = files.resolve_hadoop_path(
                self.spark, self.path(self._folded.pop(0))
            )
            fs.delete(expired_path, True)

    def note(self, generation: int) -> Any:
        return self._description(generation)["note"]

    def read(self, *generations: int) -> DataFrame:
        if not generations:
            raise FileNotFoundError(f"nothing has been committed under {self.root}")
        return self._rows(
            StructType.fromJson(self._description(generations[-1])["schema"]),
            generations,
        )

    def latest(self) -> DataFrame:
        return self.read(*self.numbers()[-1:])

    def all(self) -> DataFrame:
        return self.read(*self.numbers())

    def _rows(self, schema: StructType, generations: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(self.path, generations)).select(*schema.names)

    def _description(self, generation: int) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self._marker(generation)))

    def _marker(self, generation: int | str) -> str:
        return f"{self.path(generation)}/{_COMMIT_MARKER}"
