"""Cleaned pin, geo and user tables and their denormalized joins.

All joins are inner joins on the post key, so duplicate keys fan out: a key that appears twice in all
three tables produces eight joined rows, and a key missing from any table produces none.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import GEO, KEY, PIN, USER, Entity
from feedloom.functions.times import utc_year
from feedloom.functions.values import AGE_BANDS, NULL_SENTINELS, age_group
from feedloom.operators.cleaning import (
    clean_geo,
    clean_pin,
    clean_user,
    with_common_key,
)
from feedloom.operators.joins import HotKeys, fanout_join, find_hot_keys, drop_null_keys
from feedloom.sources.dataset import read_raw_records


@dataclass(frozen=True)
class ReportRules:
    """Cleaning and parsing options for reports. The defaults match the standard report definitions.

    Each flag fixes a known data quality issue: `dedupe` deduplicates replayed records, `magnitudes`
    parses values like `1.5k` and `2M`, and `strict_ages` excludes minors and unknown ages from `50+`.
    """

    dedupe: bool = False
    magnitudes: bool = False
    strict_ages: bool = False
    markers: Sequence[str] = NULL_SENTINELS
    age_bands: Sequence[tuple[int, int]] = AGE_BANDS


STANDARD_RULES = ReportRules()


class Posts:
    """Cleaned pin, geo and user tables. `read_raw` is called lazily to load an entity's raw records."""

    def __init__(
        self,
        read_raw: Callable[[Entity], DataFrame],
        rules: ReportRules = STANDARD_RULES,
    ):
        self._raw = read_raw
        self.rules = rules

    @classmethod
    def in_folder(
        cls, spark: SparkSession, data_dir: str, rules: ReportRules = STANDARD_RULES
    ) -> Posts:
        return cls(lambda entity: read_raw_records(spark, data_dir, entity), rules)

    @cached_property
    def pin(self) -> DataFrame:
        return self._table(PIN)

    @cached_property
    def geo(self) -> DataFrame:
        return self._table(GEO)

    @cached_property
    def user(self) -> DataFrame:
        return self._table(USER)

    def located_rows(self) -> DataFrame:
        """Join pins and locations on the post key, returning one row per matching pair."""
        return self._wide_rows(PIN, GEO)

    def complete_rows(self) -> DataFrame:
        """Join pins, locations and users on the post key, with `age_group` as the first column."""
        return self._wide_rows(PIN, GEO, USER).select(self._age_group(), "*")

    def facts(self, entity: Entity) -> DataFrame:
        """Select an entity's post key and the columns that reports group by."""
        if entity == PIN:
            return self.pin.select(KEY, "category", "poster_name", "follower_count")
        if entity == GEO:
            return self.geo.select(
                KEY, "country", utc_year(F.col("timestamp")).alias("year")
            )
        join_year = utc_year(F.col("date_joined")).alias("join_year")
        return self.user.select(
            KEY, self._age_group(), join_year, F.isnotnull("user_name").alias("named")
        )

    def _table(self, entity: Entity, by_key: bool = False) -> DataFrame:
        raw_df = self._raw(entity)
        null_sentinels = self.rules.markers
        if entity == PIN:
            cleaned_df = clean_pin(
                raw_df, markers=null_sentinels, magnitudes=self.rules.magnitudes
            )
        else:
            cleaned_df = (clean_geo if entity == GEO else clean_user)(
                raw_df, markers=null_sentinels
            )
        if not self.rules.dedupe:
            return cleaned_df
        return (
            drop_null_keys(cleaned_df).repartition(KEY) if by_key else cleaned_df
        ).distinct()

    def _wide_rows(self, *entities: Entity) -> DataFrame:
        hot_keys = self._hot_keys(*entities)
        # Without hot keys, the deduplication and the join can share a single shuffle on the join key.
        join_inputs = {
            entity: self._table(entity, by_key=not hot_keys) for entity in entities
        }
        join_inputs[GEO] = join_inputs[GEO].select(F.col(KEY).alias("ind_geo"), "*")
        return fanout_join(list(join_inputs.values()), hot_keys)

    def _age_group(self) -> Column:
        return age_group(
            F.col("age"), self.rules.age_bands, self.rules.strict_ages
        ).alias("age_group")

    def _hot_keys(self, *entities: Entity) -> HotKeys:
        # Counting raw keys gives an upper bound on rows per key and avoids deduplicating twice.
        return find_hot_keys(
            [with_common_key(self._raw(entity), entity) for entity in entities]
        )
