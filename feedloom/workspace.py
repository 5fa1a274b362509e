"""Store intermediate results on shared storage that survives executor loss.

All results are written under the shared directory configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedloom import files
from feedloom.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unlike a session config, a local property is scoped to one thread and the threads that it starts for Spark.
_RESULTS_FOLDER_SETTING = "feedloom.results.folder"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only a local session may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="feedloom-"))
    return context.getCheckpointDir()


def unique_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/feedloom/{unique_name(label)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory, preserving its partitions and their row order."""
    spark = frame.sparkSession
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return frame.checkpoint()


def materialise(frame: DataFrame, path: str) -> DataFrame:
    """Write `frame` as Parquet to a new directory at `path` and read it back."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Materialize `frame` as Parquet, giving downstream steps pruning and accurate size statistics."""
    results_dir = frame.sparkSession.sparkContext.getLocalProperty(
        _RESULTS_FOLDER_SETTING
    )
    return materialise(
        frame,
        (
            f"{results_dir}/{unique_name(label)}"
            if results_dir
            else new_folder(frame.sparkSession, label)
        ),
    )


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that `materialize` wrote inside the block. Wrap an entire job in this."""
    context = spark.sparkContext
    previous_dir = context.getLocalProperty(_RESULTS_FOLDER_SETTING)
    with ScratchSpace(spark) as scratch:
        context.setLocalProperty(_RESULTS_FOLDER_SETTING, scratch.folder)
        try:
            yield
        finally:
            context.setLocalProperty(_RESULTS_FOLDER_SETTING, previous_dir)


class ScratchSpace:
    """Context manager for intermediate tables scoped to one `with` block.

    Each instance gets a unique directory, which is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folder = new_folder(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        fs, path = files.resolve_hadoop_path(self._spark, self.folder)
        fs.delete(path, True)

    def save(self, frame: DataFrame) -> DataFrame:
        return materialise(frame, f"{self.folder}/{unique_name('table')}")
