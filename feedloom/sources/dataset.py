"""Readers for a data directory containing Parquet snapshots of each pipeline stage.

| table             | contents                                           |
| ----------------- | -------------------------------------------------- |
| `source_<entity>` | snapshot of the source database                    |
| `topic_messages`  | topic messages awaiting ingestion                  |
| `raw_<entity>`    | ingested raw records                               |
| `stream_<entity>` | stream records with their arrival timestamps       |

Each table is a file or directory named `<table>.parquet`.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom import files
from feedloom.entities import ENTITIES, Entity
from feedloom.sources.endpoints import Endpoint
from feedloom.sources.streams import read_records

MESSAGE_SCHEMA = "message_id bigint, topic string, arrived_at timestamp, body string"
STREAM_RECORD_SCHEMA = (
    "sequence_number bigint, partition_key string, arrived_at timestamp, data binary"
)

_BATCH_BYTES_PER_CORE = 256 * 2**20


def source_rows(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return spark.read.schema(entity.declared_schema).parquet(
        f"{data_dir}/source_{entity.name}.parquet"
    )


def read_source_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    return {entity: source_rows(spark, data_dir, entity) for entity in ENTITIES}


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(
        f"{data_dir}/topic_messages.parquet"
    )


def read_raw_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    return spark.read.schema(entity.landed_schema).parquet(
        f"{data_dir}/raw_{entity.name}.parquet"
    )


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    return {entity: read_raw_records(spark, data_dir, entity) for entity in ENTITIES}


def stream_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read captured stream records as a batch DataFrame."""
    return spark.read.schema(STREAM_RECORD_SCHEMA).parquet(
        f"{data_dir}/stream_{entity.name}.parquet"
    )


def replay_stream(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Replay captured records as a stream in micro-batches sized to the cluster. Order is not guaranteed."""
    options = {
        "maxBytesPerTrigger": str(
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    }
    # The file stream source accepts a directory or glob but not a single file; the braces make the path a glob.
    pattern = f"{data_dir}/{{stream_{entity.name}.parquet}}"
    return read_records(
        spark, Endpoint("parquet", pattern, options, STREAM_RECORD_SCHEMA)
    )


def replay_in_order(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity], folder: str
) -> Iterator[tuple[list[DataFrame], bool]]:
    """Replay captured records to file streams under a new `folder`, in batches sized to the cluster.

    Capture files may not be in arrival order, so a watermarked query could treat records from a later file
    as late data. To prevent this, all captures are range-partitioned together by arrival time. Yields
    `(streams, is_last_batch)` after each batch is moved into the input directories.
    """
    num_cores = spark.sparkContext.defaultParallelism
    total_bytes = sum(
        files.size(spark, f"{data_dir}/stream_{entity.name}.parquet")
        for entity in entities
    )
    num_partitions = num_cores * max(
        math.ceil(total_bytes / (_BATCH_BYTES_PER_CORE * num_cores)), 1
    )
    captures = [
        stream_records(spark, data_dir, entity).withColumn("entity", F.lit(entity.name))
        for entity in entities
    ]
    partitioned_df = reduce(DataFrame.union, captures).repartitionByRange(
        num_partitions, "arrived_at", "sequence_number"
    )
    partitioned_df.write.parquet(f"{folder}/waiting", partitionBy="entity")

    paths_by_batch = defaultdict(list)
    for path in files.glob_paths(spark, f"{folder}/waiting/entity=*/part-*"):
        paths_by_batch[int(re.findall(r"/part-(\d+)", path)[-1]) // num_cores].append(
            path
        )
    input_dirs = [f"{folder}/entity={entity.name}" for entity in entities]
    for input_dir in input_dirs:
        files.make_directory(spark, input_dir)
    batch_ids = sorted(paths_by_batch) or [0]
    for batch_id in batch_ids:
        for path in paths_by_batch[batch_id]:
            files.move(spark, path, "/".join([folder, *path.split("/")[-2:]]))
        streams = [
            read_records(
                spark, Endpoint("parquet", input_dir, schema=STREAM_RECORD_SCHEMA)
            )
            for input_dir in input_dirs
        ]
        yield streams, batch_id == batch_ids[-1]
