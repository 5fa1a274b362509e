"""Enrich streamed pins with pin and poster history from the batch pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.entities import KEY, PIN
from feedloom.operators.joins import (
    drop_null_keys,
    lookup_join,
    prefilter_by_keys,
    distinct_by_key,
)
from feedloom.session import run_concurrently
from feedloom.streaming.ingest import extract_fields
from feedloom.streaming.job import StreamJob
from feedloom.workspace import materialize

ENRICHED_PINS = "enriched_pins"


@dataclass(frozen=True)
class _HistoryLookup:
    """A lookup against historical data: its output column, join keys and default for unmatched rows."""

    name: str
    keys: tuple[str, ...]
    default: int | bool

    def table(self, landed_pins: DataFrame) -> DataFrame:
        if self.keys == (KEY,):
            return distinct_by_key(landed_pins).withColumn(self.name, F.lit(True))
        return (
            drop_null_keys(landed_pins)
            .dropna(subset=self.keys)
            .groupBy(*self.keys)
            .agg(F.count_distinct(KEY).alias(self.name))
        )


_HISTORY_LOOKUPS = (
    _HistoryLookup("landed_posts", ("poster_name",), 0),
    _HistoryLookup("landed_in_category", ("poster_name", "category"), 0),
    _HistoryLookup("already_landed", (KEY,), False),
)


def start_enrichment(
    pins: DataFrame, landed_pins: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Append each pin record with its poster's landed post counts (total and in the pin's category)
    and a flag for whether the pin itself has landed.

    The cleaned `landed_pins` are aggregated once at job startup rather than for every micro-batch.
    """
    lookup_tables = run_concurrently(
        job.spark,
        lambda lookup: materialize(lookup.table(landed_pins), lookup.name),
        _HISTORY_LOOKUPS,
    )
    columns = ["sequence_number", KEY, "poster_name", "category"]

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df
        row_count = batch_df.count()
        for lookup, lookup_df in lookup_tables.items():
            enriched_df = lookup_join(
                enriched_df,
                prefilter_by_keys(lookup_df, batch_df, lookup.keys, row_count),
                lookup.keys,
                "left",
            )
        return enriched_df.select(
            *columns,
            *(
                F.coalesce(lookup.name, F.lit(lookup.default)).alias(lookup.name)
                for lookup in _HISTORY_LOOKUPS
            ),
        )

    records = extract_fields(
        pins, PIN, [PIN.key, "poster_name", "category"], ["sequence_number"]
    )
    return job.append_batches(records, ENRICHED_PINS, enrich_batch, cache=True)
