"""Compact the small files appended by a stream into a few large files, partitioned by year."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.sources.generations import GenerationStore
from feedloom.sources.tables import YEAR_COLUMN, with_post_year

FILE_BYTES = 256 * 2**20


def compact_by_year(
    locations: DataFrame, target: GenerationStore, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact a stored location table into a new generation of `target`, in files of about `file_bytes`.

    The generation is published only after its row count is validated, and the source is never modified,
    so an interruption leaves the previous table in use. Files are range-partitioned by timestamp, which
    enables data skipping for time range queries.
    """
    file_stats = locations.groupBy("_metadata.file_path", "_metadata.file_size").count()
    source_count, source_bytes = (
        total or 0
        for total in file_stats.agg(F.sum("count"), F.sum("file_size")).first()
    )

    # Salt with a hash of the row's origin so that rows with equal or null timestamps can span partitions.
    salt = F.xxhash64(
        "_metadata.file_path", "_metadata.file_block_start", *locations.columns
    )
    sorted_df = (
        with_post_year(locations.withColumn("_origin", salt))
        .repartitionByRange(
            max(1, math.ceil(source_bytes / file_bytes)), "timestamp", "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(YEAR_COLUMN, "timestamp")
    )
    generation = target.next_number()
    staged_df = target.stage(generation, sorted_df, [YEAR_COLUMN])
    staged_count = staged_df.count()
    if staged_count != source_count:
        raise RuntimeError(
            f"compaction wrote {staged_count} rows in place of {source_count}; the copy was not published"
        )
    target.publish(generation, staged_df.schema)
    return staged_df
