"""The landing zone: topic records as JSON lines in `topics/<topic>/partition=<n>/*.json`."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from feedloom import files
from feedloom.entities import DEFAULT_FEED, ENTITIES, KEY, Entity
from feedloom.session import run_concurrently
from feedloom.sources.dataset import MESSAGE_SCHEMA
from feedloom.sources.generations import GenerationStore
from feedloom.sources.topics import with_records

_QUARANTINE = "set_aside"
_KEY_SCHEMA = StructType(
    [
        StructField(key, LongType())
        for key in sorted({entity.key for entity in ENTITIES})
    ]
)
_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class LandingZone:
    spark: SparkSession
    root: str
    feed: str = DEFAULT_FEED

    def topic_folder(self, entity: Entity) -> str:
        return f"{self.root}/topics/{entity.topic(self.feed)}"

    def load(
        self, entity: Entity, infer_schema: bool = False, partitions: str = "*"
    ) -> DataFrame:
        """Read an entity's landed records, one row per line. A malformed line becomes a row of nulls.

        `partitions` is a glob pattern for the partition numbers. Schema inference takes an extra pass
        over the files; it uses the inferred types for declared columns and adds undeclared fields.
        """
        topic_dir = self.topic_folder(entity)
        if not files.exists(self.spark, topic_dir):
            raise FileNotFoundError(f"nothing has ever landed in {topic_dir}")
        partition_paths = files.glob_paths(
            self.spark, f"{topic_dir}/partition={partitions}"
        )
        if not partition_paths:
            return self._nothing(entity.landed_schema)
        reader = self.spark.read.options(**_JSON_READ_OPTIONS)
        if not infer_schema:
            return reader.json(partition_paths, entity.landed_schema)
        inferred_fields = {
            field.name: field for field in reader.json(partition_paths).schema
        }
        declared_fields = [
            inferred_fields.pop(field.name, field) for field in entity.landed_schema
        ]
        return reader.json(
            partition_paths, StructType([*declared_fields, *inferred_fields.values()])
        )

    def lines(self) -> DataFrame:
        """Return every landed line as text, with its topic, partition and post key."""
        path_parts = F.split("_metadata.file_path", "/")
        lines_df = (
            self.spark.read.options(**_JSON_READ_OPTIONS)
            .text(f"{self.root}/topics")
            .select(
                F.element_at(path_parts, -3).alias("topic"),
                F.substring_index(F.element_at(path_parts, -2), "=", -1)
                .cast("int")
                .alias("partition_no"),
                F.col("value").alias("record"),
            )
        )
        return lines_df.select(
            "topic", "partition_no", self._post_key().alias(KEY), "record"
        )

    def set_aside(self) -> DataFrame:
        """Read quarantined messages, which yielded no records and are stored intact for repair and replay."""
        return self.spark.read.json(f"{self.root}/{_QUARANTINE}", MESSAGE_SCHEMA)

    def land(
        self, messages: DataFrame, partitions: int = 8, track_message_ids: bool = True
    ) -> None:
        """Land the records of unprocessed messages. A record's partition is its key modulo `partitions`.

        Files are staged first, then the message ids are committed, and only then are the files moved
        into place. A run interrupted before the commit publishes nothing; one interrupted after it
        is completed by the next run.

        Committing the ids takes a second pass over the messages, and only later loads read them. Disable
        `track_message_ids` only if no later load or retry will follow, as it would land duplicates.
        """
        ledger = GenerationStore(self.spark, f"{self.root}/landed_messages")
        load_ids = ledger.numbers()
        if load_ids:
            self._publish(load_ids[-1])
            messages = exclude_processed_messages(messages, ledger.read(*load_ids))
        load_id = ledger.next_number()
        self._as_lines(messages, partitions).write.partitionBy("folder").mode(
            "overwrite"
        ).text(self._staging(load_id))
        if track_message_ids:
            ledger.commit(load_id, messages.select("message_id").distinct())
        self._publish(load_id)

    def _as_lines(self, messages: DataFrame, partitions: int) -> DataFrame:
        """Return an output `line` and target `folder` for each record, and for each message without records."""
        partition = F.coalesce(F.pmod(self._post_key(), partitions), F.lit(0))
        folder = F.concat(
            F.lit("topics/"), "topic", F.lit("/partition="), partition.cast("string")
        )
        message_json = F.to_json(
            F.struct(*messages.columns),
            {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
        )
        return (
            with_records(messages, self.feed)
            .withColumn("record", F.explode_outer("records"))
            .select(
                F.when(F.isnotnull("record"), folder)
                .otherwise(_QUARANTINE)
                .alias("folder"),
                F.coalesce("record", message_json).alias("line"),
            )
        )

    def _publish(self, load_id: int) -> None:
        def move_staged_file(staged_path: str) -> None:
            folder, file_name = staged_path.split("/")[-2:]
            target = f"{unquote(folder.removeprefix('folder='))}/load-{load_id}-{file_name.removesuffix('.txt')}.json"
            files.move(self.spark, staged_path, f"{self.root}/{target}")

        for folder in (f"{self.root}/{_QUARANTINE}", *map(self.topic_folder, ENTITIES)):
            files.make_directory(self.spark, folder)
        run_concurrently(
            self.spark,
            move_staged_file,
            files.glob_paths(
                self.spark, f"{self._staging(load_id)}/folder=*/part-*.txt"
            ),
        )

    def _staging(self, load_id: int) -> str:
        return f"{self.root}/staging/load={load_id}"

    def _post_key(self) -> Column:
        """Extract the post key from `record`, using the key field of the entity that matches its `topic`."""

        def select_key(keys: Column) -> Column:
            return F.coalesce(
                *(
                    F.when(F.col("topic") == entity.topic(self.feed), keys[entity.key])
                    for entity in ENTITIES
                )
            )

        return F.transform(F.array(F.from_json("record", _KEY_SCHEMA)), select_key)[0]

    def _nothing(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )


def exclude_processed_messages(
    messages: DataFrame, processed_ids: DataFrame
) -> DataFrame:
    """Drop messages in `processed_ids`. Ids mostly increase, so few are scanned and bodies are rarely shuffled."""
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    ids_in_range = processed_ids.filter(F.col("message_id").between(min_id, max_id))
    return (
        messages
        if ids_in_range.isEmpty()
        else messages.join(ids_in_range, "message_id", "left_anti")
    )
