"""Incrementally update a table and a report from new topic messages, without reprocessing the full history.

Messages are applied in loads of whole UTC arrival days, oldest first. Using several days per load
makes a backlog cheaper to process and gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom import files
from feedloom.entities import DEFAULT_FEED, GEO, KEY, PIN
from feedloom.functions.times import utc_date
from feedloom.operators.cleaning import clean_geo, nullify_sentinels, union_entities
from feedloom.operators.joins import drop_null_keys, prefilter_by_keys, count_by_key
from feedloom.sources.generations import GenerationStore
from feedloom.sources.landing import exclude_processed_messages
from feedloom.sources.tables import YEAR_COLUMN, with_post_year
from feedloom.sources.topics import decode_topic_records
from feedloom.workspace import ScratchSpace

_LOCATION_COLUMNS = (KEY, "country", "coordinates", "timestamp")
_LOCATION_SCHEMA = "ind bigint, country string, coordinates string, timestamp timestamp, post_year int, first_loaded date"


@dataclass(frozen=True)
class LocationTable:
    """Cleaned, deduplicated locations with their first arrival date, partitioned by post year."""

    spark: SparkSession
    path: str
    feed: str = DEFAULT_FEED

    def create(self, raw_geo: DataFrame) -> None:
        """Initialise the table from existing raw records. Like an incremental load, this is idempotent."""
        locations = with_post_year(
            drop_null_keys(clean_geo(raw_geo)).distinct()
        ).withColumn("first_loaded", F.lit(None).cast("date"))
        if files.exists(self.spark, self.path):
            locations = _find_new_locations(locations, self.read())
        locations.write.parquet(self.path, "append", YEAR_COLUMN)

    def read(self) -> DataFrame:
        stored_df = self.spark.read.schema(_LOCATION_SCHEMA).parquet(self.path)
        return stored_df.select(*_LOCATION_COLUMNS, YEAR_COLUMN, "first_loaded")

    def merge(self, messages: DataFrame, days_per_load: int = 1) -> None:
        """Insert new locations from `messages`, partitioned by the year of their event time.

        The merge is append-only and skips existing rows, so a partially completed load is safe to retry.
        """
        records = clean_geo(
            decode_topic_records(messages, GEO, ["arrived_at"], feed=self.feed),
            ["arrived_at"],
        )
        incoming_df = (
            drop_null_keys(records)
            .groupBy(*_LOCATION_COLUMNS)
            .agg(utc_date(F.min("arrived_at")).alias("day"))
        )
        with ScratchSpace(self.spark) as scratch:
            incoming_df = scratch.save(
                with_post_year(incoming_df).sortWithinPartitions("day")
            )
            years_agg = F.collect_set(F.struct(YEAR_COLUMN)).alias("years")
            for load_df, daily_stats in _split_into_loads(
                incoming_df, days_per_load, years_agg
            ):
                affected_years = {
                    year[0] for stats in daily_stats for year in stats.years
                }
                self._insert_absent(
                    load_df.withColumnRenamed("day", "first_loaded"),
                    affected_years,
                    _rows(daily_stats),
                )

    def _insert_absent(
        self, load_df: DataFrame, years: set[int | None], row_count: int
    ) -> None:
        partition_filter = F.col(YEAR_COLUMN).isin(list(years - {None})) | (
            F.isnull(YEAR_COLUMN) & F.lit(None in years)
        )
        new_locations = _find_new_locations(
            load_df,
            prefilter_by_keys(
                self.read().filter(partition_filter), load_df, [KEY], row_count
            ),
        )
        new_locations.hint("rebalance", YEAR_COLUMN).write.parquet(
            self.path, "append", YEAR_COLUMN
        )


class CategoryCountsReport:
    """Joined row counts per country and category, including how many were added by topic messages.

    Each load is first committed as a narrow table of per-key counts, along with its message IDs. The
    counts are then applied to the report one load at a time, so each load is counted exactly once even
    after a failure. Every `compact_every` loads, the accumulated counts are compacted into one table
    sorted by key, from which a load reads only its own key range.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed: str = DEFAULT_FEED,
        compact_every: int = 16,
    ):
        self._spark = spark
        self._feed = feed
        self._compact_every = compact_every
        self._tallies = GenerationStore(spark, f"{root}/tallies")
        self._compacted = GenerationStore(spark, f"{root}/compacted")
        self._ledger = GenerationStore(spark, f"{root}/applied_messages")
        self._report = GenerationStore(spark, f"{root}/report")

    def create(self, raw_pin: DataFrame, raw_geo: DataFrame) -> None:
        """Initialise the report from existing raw records."""
        self._apply(0, _union_labels(raw_pin, raw_geo), None)

    def read(self) -> DataFrame:
        return self._report.latest()

    def update(self, messages: DataFrame, days_per_load: int = 1) -> None:
        """Apply messages whose IDs have not been processed yet, regardless of arrival time."""
        self._catch_up()
        if applied_generations := self._ledger.numbers():
            messages = exclude_processed_messages(
                messages, self._ledger.read(*applied_generations)
            )
        metadata_cols = ["arrived_at", "message_id"]
        pin_df = decode_topic_records(
            messages, PIN, metadata_cols, [PIN.key, "category"], self._feed
        )
        geo_df = decode_topic_records(
            messages, GEO, metadata_cols, [GEO.key, "country"], self._feed
        )
        incoming_df = _union_labels(
            pin_df, geo_df, utc_date(F.col("arrived_at")).alias("day"), "message_id"
        )

        with ScratchSpace(self._spark) as scratch:
            incoming_df = scratch.save(
                drop_null_keys(incoming_df).sortWithinPartitions("day")
            )
            loads = _split_into_loads(
                incoming_df,
                days_per_load,
                F.array(F.min(KEY), F.max(KEY)).alias("key_range"),
            )
            for generation, (load_df, daily_stats) in enumerate(
                loads, start=self._tallies.next_number()
            ):
                key_bounds = [key for stats in daily_stats for key in stats.key_range]
                self._ledger.stage(generation, load_df.select("message_id").distinct())
                self._apply(
                    generation,
                    load_df,
                    {
                        "rows": _rows(daily_stats),
                        "keys": [min(key_bounds), max(key_bounds)],
                    },
                )

    def _apply(
        self, generation: int, labels_df: DataFrame, metadata: dict | None
    ) -> None:
        self._tallies.commit(
            generation, count_by_key(labels_df, "entity", "label"), ["entity"], metadata
        )
        self._catch_up()

    def _catch_up(self) -> None:
        def sum_counts(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name) for name in ("category_count", "added_count")
            )
            return df.groupBy("country", "category").agg(*sums)

        for generation in range(
            self._report.next_number(), self._tallies.next_number()
        ):
            if generation and not self._ledger.has(generation):
                self._ledger.publish(generation, StructType().add("message_id", "long"))
            added_count = F.col("category_count") if generation else F.lit(0)
            self._report.fold(
                generation,
                self._new_pairs(generation).withColumn("added_count", added_count),
                sum_counts,
            )

    def _new_pairs(self, generation: int) -> DataFrame:
        """Compute a load's join delta: its pins with all locations so far, plus earlier pins with its locations."""
        load_counts = self._tallies.read(generation)
        if generation == 0:
            return _join_label_counts(load_counts, load_counts)
        metadata = self._tallies.note(generation)
        counts_in_range = self._before(generation).filter(
            F.col(KEY).between(*metadata["keys"])
        )
        prior_counts = prefilter_by_keys(
            counts_in_range, load_counts, [KEY], metadata["rows"]
        )
        return _join_label_counts(
            load_counts, load_counts.unionByName(prior_counts)
        ).unionByName(_join_label_counts(prior_counts, load_counts))

    def _before(self, generation: int) -> DataFrame:
        """Return the counts of all loads before `generation`, compacting if due. Compacted table N covers loads 0 to N - 1."""
        latest_compacted = self._compacted.numbers()[-1:]
        uncompacted = range(latest_compacted[0] if latest_compacted else 0, generation)
        generations_by_store = {
            self._compacted: latest_compacted,
            self._tallies: uncompacted,
        }
        counts = reduce(
            DataFrame.unionByName,
            (
                store.read(*generations)
                for store, generations in generations_by_store.items()
                if generations
            ),
        )
        if len(uncompacted) < self._compact_every:
            return counts
        compacted_counts = counts.groupBy(KEY, "entity", "label").agg(
            F.sum("copies").alias("copies")
        )
        self._compacted.commit(generation, compacted_counts.orderBy(KEY))
        return self._compacted.read(generation)


def _find_new_locations(locations: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the locations missing from `existing_df`. Rows are compared as structs to make the anti join null-safe."""
    join_key = F.struct(*_LOCATION_COLUMNS)
    return locations.join(
        existing_df.select(join_key.alias("held")),
        join_key == F.col("held"),
        "left_anti",
    )


def _split_into_loads(
    incoming_df: DataFrame, days_per_load: int, agg_expr: Column
) -> Iterator[tuple[DataFrame, tuple[Row, ...]]]:
    """Split rows into loads by `day`, yielding each load with its daily row counts and `agg_expr` results."""
    all_daily_stats = sorted(
        incoming_df.groupBy("day").agg(F.count("*").alias("rows"), agg_expr).collect()
    )
    for daily_stats in batched(all_daily_stats, days_per_load):
        yield incoming_df.filter(
            F.col("day").between(daily_stats[0].day, daily_stats[-1].day)
        ), daily_stats


def _rows(daily_stats: tuple[Row, ...]) -> int:
    return sum(stats.rows for stats in daily_stats)


def _union_labels(
    pin_df: DataFrame, geo_df: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Union pins and locations, using the category or country as `label`."""
    dfs_by_entity = {
        PIN: pin_df.select(PIN.key, F.col("category").alias("label"), *extra_cols),
        GEO: geo_df.select(GEO.key, F.col("country").alias("label"), *extra_cols),
    }
    return nullify_sentinels(union_entities(dfs_by_entity))


def _join_label_counts(pin_source_df: DataFrame, geo_source_df: DataFrame) -> DataFrame:
    pin_counts = pin_source_df.filter(F.col("entity") == PIN.name).selectExpr(
        KEY, "label AS category", "copies AS pins"
    )
    geo_counts = geo_source_df.filter(F.col("entity") == GEO.name).selectExpr(
        KEY, "label AS country", "copies AS places"
    )
    pair_count = F.when(
        F.isnotnull("category"), F.col("pins") * F.col("places")
    ).otherwise(0)
    return pin_counts.join(geo_counts, KEY).select(
        "country", "category", pair_count.alias("category_count")
    )
