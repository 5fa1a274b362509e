"""Tests for hashing and for bucketing packed records by key."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import arrays, buckets
from feedloom.llm.corpus import stored_steps


@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"a", b"abcdefgh", b"\0" * 8]), min_size=1
        ).map(b"".join),
        min_size=1,
    )
)
@settings(deadline=None, derandomize=True, database=None)
def test_range_hashes_match_iff_bytes_are_equal(texts):
    data, offsets = arrays.to_flat_bytes(pa.array(texts))
    hashes = arrays.hash_ranges(data, offsets[:-1], offsets[1:])
    assert len(set(texts)) == len(set(hashes)) == len(set(zip(texts, hashes)))


@pytest.mark.parametrize("fan_out", [4, 4096], ids=["three shuffles", "one shuffle"])
def test_records_with_same_key_go_to_same_bucket(spark, fan_out):
    partitioner = buckets.Buckets({"key": "i8", "value": "i4"}, 50, 8, fan_out)

    def pack_records(batches):
        id_arrays = (batch["id"].to_numpy() for batch in batches)
        return partitioner.pack(
            (arrays.mix(ids % 500), {"key": ids % 500, "value": ids})
            for ids in id_arrays
        )

    def sum_by_key(shuffled_buckets):
        for bucket in shuffled_buckets:
            keys, key_indices = np.unique(bucket["key"], return_inverse=True)
            yield pa.record_batch(
                {"key": keys, "total": np.bincount(key_indices, bucket["value"])}
            )

    packed = spark.range(0, 5000, 1, 3).mapInArrow(pack_records, buckets.PARCELS)
    totals = partitioner.apply(packed, sum_by_key, "key bigint, total double").collect()
    assert sorted(map(tuple, totals)) == [
        (key, sum(range(key, 5000, 500))) for key in range(500)
    ]


def test_hot_key_broadcast_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_FREQUENT_KEYS", 2)
    df = spark.range(1, 1024, 1, 1).selectExpr("bigint(length(bin(id))) AS key")
    with stored_steps(spark) as save:
        hot_keys = buckets.find_hot_keys(
            df, lambda batches: (batch["key"].to_numpy() for batch in batches), save, 8
        )
    assert [column.tolist() for column in hot_keys.value] == [[9, 10], [256, 512]]
