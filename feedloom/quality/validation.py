"""Quarantine raw records with values that cleaning would silently discard or reports would misclassify."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import ENTITIES, GEO, KEY, PIN, USER, Entity
from feedloom.functions.times import parse_timestamp
from feedloom.functions.values import (
    AGE_BANDS,
    NULL_SENTINELS,
    followers,
    is_valid_coordinate,
)
from feedloom.operators.cleaning import union_entities
from feedloom.session import run_concurrently
from feedloom.sources.generations import GenerationStore

PASSED, QUARANTINED = "passed", "quarantined"


def build_validation_rules(entity: Entity) -> dict[str, Column]:
    """Map each validation error for an entity's raw rows to the condition that triggers it."""

    def is_unparseable(name: str, parser) -> Column:
        return ~F.col(name).isin(*NULL_SENTINELS) & parser(F.col(name)).isNull()

    rules = {"missing_key": F.isnull(entity.key)}
    if entity == PIN:
        rules["unreadable_followers"] = is_unparseable("follower_count", followers)
    if entity == GEO:
        rules["unreadable_time"] = is_unparseable("timestamp", parse_timestamp)
        rules["bad_coordinates"] = ~is_valid_coordinate(
            F.col("latitude"), F.col("longitude")
        )
    if entity == USER:
        rules["unreadable_time"] = is_unparseable("date_joined", parse_timestamp)
        rules["unbanded_age"] = F.isnull("age") | (F.col("age") < AGE_BANDS[0][0])
    return rules


def with_validation_errors(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Add a `problems` column listing each row's validation errors."""
    errors = [
        F.when(condition, error)
        for error, condition in build_validation_rules(entity).items()
    ]
    return raw_df.withColumn("problems", F.array_compact(F.array(*errors)))


@dataclass(frozen=True)
class ValidatedRecordStore:
    """Store of validated records. Each run adds a generation under `<root>/<entity>`, partitioned by `verdict`."""

    spark: SparkSession
    root: str

    def screen(self, raw_tables: Mapping[Entity, DataFrame]) -> None:
        """Validate and store rows in one write per entity, so that each lands in exactly one verdict partition."""
        verdict = F.when(F.size("problems") > 0, QUARANTINED).otherwise(PASSED)

        def write(entity: Entity) -> None:
            store = self._runs(entity)
            validated_df = with_validation_errors(
                raw_tables[entity], entity
            ).withColumn("verdict", verdict)
            store.commit(store.next_number(), validated_df, ["verdict"])

        run_concurrently(self.spark, write, raw_tables)

    def passed(self, entity: Entity) -> DataFrame:
        return self._with_verdict(entity, PASSED).drop("problems")

    def quarantined(self, entity: Entity) -> DataFrame:
        return self._with_verdict(entity, QUARANTINED)

    def problem_counts(self) -> DataFrame:
        """Count quarantined rows per entity, post key and validation error."""
        quarantined_tables = {
            entity: self.quarantined(entity).select(entity.key, "problems")
            for entity in ENTITIES
        }
        errors = union_entities(quarantined_tables).select(
            "entity", KEY, F.explode("problems").alias("problem")
        )
        return errors.groupBy("entity", KEY, "problem").agg(
            F.count("*").alias("row_count")
        )

    def _with_verdict(self, entity: Entity, verdict: str) -> DataFrame:
        return (
            self._runs(entity)
            .latest()
            .filter(F.col("verdict") == verdict)
            .drop("verdict")
        )

    def _runs(self, entity: Entity) -> GenerationStore:
        return GenerationStore(self.spark, f"{self.root}/{entity.name}")
