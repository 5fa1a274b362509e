"""Spark helpers shared by the operators: input tables, row keys, materialized steps and span removal."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.arrays import Batches
from feedloom.session import overridden
from feedloom.workspace import ScratchSpace, materialize, unique_name

# Join key for findings. Ids may be null or duplicated, so an id alone does not identify a row.
ROW_KEY_COLUMNS = ["doc", "version"]
ROW_KEY_SCHEMA = "doc bigint, version bigint"
# Maximum row count for broadcasting a table with a few fixed-width columns.
MAX_BROADCAST_ROWS = 1_000_000

_NULL_ID_SENTINEL = 2**63 - 1
_LOW_DISK_CONF = {
    # Once a step is materialized, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

SaveFn = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def row_key() -> list[Column]:
    """Return the row key: `doc` (the id, nulls sorting last) and `version` (a hash to distinguish texts per id)."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc"
        ),
        F.xxhash64(text_or_empty()).alias("version"),
    ]


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, the row key, a non-null `text` and `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        *row_key(),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def total_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def prepare_for_packing(texts: DataFrame) -> tuple[DataFrame, int]:
    """Prepare keyed texts whose row key will be copied into many records; return them with their size in bytes.

    If all ids are unique, `version` is redundant and is set to zero so that it compresses well.
    """
    id_stats = texts.groupBy("doc").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    max_rows_per_id, size_bytes = id_stats.agg(F.max("rows"), F.sum("bytes")).first()
    return (
        texts.withColumn("version", F.lit(0).cast("bigint"))
        if max_rows_per_id == 1
        else texts
    ), size_bytes or 0


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_rows(
    df: DataFrame, func: Callable[[Batches], Iterator[list[tuple]]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields lists of tuples."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            for rows in func(batches)
        )

    return df.mapInArrow(map_batches, schema)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materializes intermediate results to shared storage, so they survive executor loss.

    They are deleted when the context exits, so the final result must be saved with `materialize`.
    """
    with overridden(spark, _LOW_DISK_CONF), ScratchSpace(spark) as scratch:
        yield scratch.save


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Make Spark choose broadcast joins from AQE runtime statistics only, never from file size estimates.

    Intermediate data on duplicates compresses so well that a file of a few MB can hold more rows than fit in memory.
    """
    static_key = "spark.sql.autoBroadcastJoinThreshold"
    aqe_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    threshold = spark.conf.get(aqe_key, None) or spark.conf.get(static_key)
    with overridden(spark, {static_key: "-1", aqe_key: threshold}):
        yield


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is small enough; otherwise leave it to a shuffle."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_findings(
    docs: DataFrame, findings: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join `docs` to `findings`, which has at most one row per row key.

    The findings are added as one struct column, uniquely named to avoid collisions; that name is returned too.
    """
    name = unique_name("findings")
    doc, version = (f"{name}_{column}" for column in ROW_KEY_COLUMNS)
    right_df = findings.select(
        F.col("doc").alias(doc),
        F.col("version").alias(version),
        F.struct("*").alias(name),
    )
    left_doc, left_version = row_key()
    return (
        docs.join(
            right_df, (left_doc == F.col(doc)) & (left_version == F.col(version)), how
        ).drop(doc, version),
        name,
    )


def exclude_rows(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against `exclusions` on the row key, keeping all columns of `docs`."""
    keys = broadcast_if_small(
        materialize(exclusions.select(*ROW_KEY_COLUMNS).distinct(), "unwanted")
    )
    return join_findings(docs, keys, "left_anti")[0]


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`. Spans are sorted, disjoint structs of byte offsets: `start` and exclusive `end`."""
    raw = text.cast("binary")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(text))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(raw, start + 1, end - start).cast("string"),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)
