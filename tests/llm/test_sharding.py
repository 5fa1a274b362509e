"""Tests for lookup table balance and stability, shard assignment and shard writes."""

from collections import Counter

import pytest

from feedloom.llm.sharding import (
    assign_shards,
    fill_table,
    make_uniform_shards,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_rows
from tests.support import assert_same_rows, get_executed_plan, collect_rows


def test_slot_counts_are_proportional_to_shard_weights():
    assert set(Counter(fill_table(make_uniform_shards(100))).values()) == {655, 656}
    assert Counter(fill_table({"small": 1, "large": 3}, 101)) == {
        "large": 76,
        "small": 25,
    }


def test_lookup_table_is_independent_of_shard_order():
    assert fill_table({"a": 1, "b": 1, "c": 1}, 101) == fill_table(
        {"c": 1, "a": 1, "b": 1}, 101
    )


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = fill_table(make_uniform_shards(50))
    after = fill_table(make_uniform_shards(51))
    assert sum(
        old != new and new != "shard-00050" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"),
    [({"a": 1}, 100), ({"a": 1}, 2**31 - 1), ({}, 7), ({"a": 0}, 7), ({"a": 8}, 7)],
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError):
        fill_table(shards, size)


def test_lookup_table_distributes_rows_evenly_without_shuffle(spark):
    shards = make_uniform_shards(8)
    sharded_df = assign_shards(spark.range(16_000), shards, key="id", size=1009)
    plan = get_executed_plan(sharded_df)
    lookup_table = fill_table(shards, 1009)
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffleQueryStage" not in plan
        and "RDD" not in plan
    )
    assert all(row.shard == lookup_table[row.slot] for row in sharded_df.collect())
    assert all(
        1800 < row_count < 2200
        for row_count in Counter(row.shard for row in sharded_df.collect()).values()
    )


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    docs_df = documents(spark, make_edge_case_rows()).withColumnsRenamed(
        {"doc": "slot", "version": "shard"}
    )
    sharded_df = assign_shards(docs_df, make_uniform_shards(3), size=101)
    manifest_df = write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=2)

    assert_same_rows(sharded_df.select("doc_id", "text"), make_edge_case_rows())
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in make_edge_case_rows()}
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/shards"), sharded_df)
    shard_sizes = Counter(
        shard for (shard,) in collect_rows(sharded_df.select("shard"))
    )
    assert_same_rows(
        manifest_df,
        [
            (shard, row_count, (row_count + 1) // 2)
            for shard, row_count in shard_sizes.items()
        ],
    )


def test_empty_table(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, []), make_uniform_shards(3), size=101)
    assert write_shards(sharded_df, f"{tmp_path}/shards").count() == 0
