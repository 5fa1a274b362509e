"""Pre-aggregated post joins for reports, using narrow weighted rows to avoid join fan-out.

Each join input is counted per key before the shuffle, and the counts are multiplied. This gives the same
results as the full join, and a key that was replayed a million times costs no more than any other.
Hot keys with too many distinct rows to benefit from pre-aggregation are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import ENTITIES, GEO, KEY, PIN, USER, Entity
from feedloom.operators.joins import (
    HotKeys,
    fanout_join,
    find_hot_keys,
    drop_null_keys,
    lookup_join,
    joined_row_count,
    count_by_key,
    distinct_by_key,
)
from feedloom.operators.ranking import top_with_ties
from feedloom.session import run_concurrently

# Unlike categorical columns, these have unbounded cardinality per key, so grouping may not reduce the row count.
_HIGH_CARDINALITY_COLUMNS = {"follower_count", "poster_name"}
_LOW_PIN_COUNT_THRESHOLD = 250
_TALLIES_PER_TASK = 20_000


class Facts:
    """Joins over the `Posts.facts` columns, which `get_facts` returns for each entity."""

    def __init__(self, get_facts: Callable[[Entity], DataFrame]):
        self._side = get_facts

    def located(self, *columns: str) -> DataFrame:
        """Select `columns` from pins joined with locations. Each row represents `weight` joined rows."""
        joined = self._joined([PIN, GEO], columns)
        return joined.select(
            *columns, (F.col("pin_rows") * F.col("geo_rows")).alias("weight")
        )

    def complete(self, *columns: str) -> DataFrame:
        """Select `columns` from pins joined with locations and users. Each row represents `weight` joined rows."""
        joined = self._joined([PIN, GEO, USER], columns)
        return joined.select(
            *columns,
            joined_row_count(["pin_rows", "geo_rows", "user_rows"]).alias("weight"),
        )

    def most_followed(self) -> DataFrame:
        """Return the most followed posters among each country's complete posts, including ties."""
        return top_with_ties(self.contenders(), ["country"], "follower_count")

    def contenders(self) -> DataFrame:
        """Return each key's most followed posters, once per matching country. Only these can rank first in a country."""
        posters = distinct_by_key(self._side(PIN), "poster_name", "follower_count")
        if not self._has_crowded_pins:
            return self._in_countries(top_with_ties(posters, [KEY], "follower_count"))
        top_posters = lookup_join(
            posters, self._highest_per_key(), [KEY, "follower_count"]
        )
        return self._in_countries(top_posters.select(*posters.columns), spread=True)

    def highest_followers(self) -> DataFrame:
        """Return rows of `country` and non-null `follower_count` that include each country's maximum."""
        return self._in_countries(self._highest_per_key())

    def _highest_per_key(self) -> DataFrame:
        max_followers = (
            drop_null_keys(self._side(PIN))
            .groupBy(KEY)
            .agg(F.max("follower_count").alias("follower_count"))
        )
        return max_followers.filter(F.isnotnull("follower_count"))

    def _joined(self, entities: Sequence[Entity], columns: Sequence[str]) -> DataFrame:
        spread = (
            not _HIGH_CARDINALITY_COLUMNS.isdisjoint(columns) and self._has_crowded_pins
        )
        return _join_sides(
            [self._tally(entity, columns) for entity in entities], spread
        )

    @cached_property
    def _has_crowded_pins(self) -> bool:
        """Whether any key has enough pins to need skew handling. Much cheaper than sizing the aggregated inputs."""
        return (
            not count_by_key(self._side(PIN))
            .filter(F.col("copies") > _LOW_PIN_COUNT_THRESHOLD)
            .isEmpty()
        )

    def _tally(self, entity: Entity, columns: Sequence[str]) -> DataFrame:
        df = self._side(entity)
        return count_by_key(
            df,
            *(name for name in df.columns if name in columns),
            name=f"{entity.name}_rows",
        )

    def _in_countries(self, pins: DataFrame, spread: bool = False) -> DataFrame:
        return _join_sides(
            [
                distinct_by_key(self._side(GEO), "country"),
                pins,
                distinct_by_key(self._side(USER)),
            ],
            spread,
        ).drop(KEY)


class SummarisedFacts(Facts):
    """Serves all the standard reports from three small materialized summaries.

    The records are read once and each join runs once, regardless of the number of reports. `save` writes a
    DataFrame to storage and reads it back.
    """

    def __init__(
        self,
        get_facts: Callable[[Entity], DataFrame],
        save: Callable[[DataFrame], DataFrame],
    ):
        spark = get_facts(PIN).sparkSession
        saved_tables = run_concurrently(
            spark, lambda entity: save(get_facts(entity)), ENTITIES
        )
        super().__init__(saved_tables.get)
        base_facts = Facts(saved_tables.get)
        summaries = {
            "located": _sum_weights(base_facts.located("country", "category", "year")),
            "complete": _sum_weights(
                base_facts.complete(
                    "category", "follower_count", "age_group", "join_year", "named"
                )
            ),
            "most_followed": base_facts.most_followed(),
        }
        self._summaries = run_concurrently(
            spark, lambda name: save(summaries[name]), summaries
        )

    def located(self, *columns: str) -> DataFrame:
        return self._summaries["located"].select(*columns, "weight")

    def complete(self, *columns: str) -> DataFrame:
        return self._summaries["complete"].select(*columns, "weight")

    def most_followed(self) -> DataFrame:
        return self._summaries["most_followed"]

    def highest_followers(self) -> DataFrame:
        return self.most_followed().drop("poster_name")


def _join_sides(dfs: Sequence[DataFrame], spread: bool) -> DataFrame:
    return fanout_join(
        dfs, find_hot_keys(dfs, _TALLIES_PER_TASK) if spread else HotKeys()
    )


def _sum_weights(weighted_df: DataFrame) -> DataFrame:
    return weighted_df.groupBy(*weighted_df.columns[:-1]).agg(
        F.sum("weight").alias("weight")
    )
