"""Assign rows to shards with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table, and the shards claim their
next free slot in round-robin order. Their slot allocations therefore differ by at most one round, and
adding or removing a shard moves few rows between the others. The table depends only on the shards, never
on the data. It is broadcast, so assigning a row takes one hash and one lookup, with no shuffle.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator, Mapping
from itertools import count, cycle, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
# Caps the size of the broadcast table while allowing 100 slots each for 10,000 shards.
MAX_TABLE_SIZE = 1_048_583


def make_uniform_shards(num_shards: int) -> dict[str, int]:
    """Return a name-to-weight mapping of `num_shards` equally weighted shards."""
    return {f"shard-{index:05d}": 1 for index in range(num_shards)}


def fill_table(shards: Mapping[str, int], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard that owns each slot. `shards` maps each name to its weight, in slots claimed per round."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {size}"
        )
    if not shards or min(shards.values()) < 1 or sum(shards.values()) > size:
        raise ValueError(
            "shards need positive weights that add up to no more than the table size"
        )

    permutations = {name: _slot_permutation(name, size) for name in shards}
    fill_order = [name for name in sorted(shards) for _ in range(shards[name])]
    owners: dict[int, str] = {}
    for name in islice(cycle(fill_order), size):
        owners[next(slot for slot in permutations[name] if slot not in owners)] = name
    return [owners[slot] for slot in range(size)]


def lookup_table(
    spark: SparkSession, shards: Mapping[str, int], size: int = TABLE_SIZE
) -> DataFrame:
    """Build the lookup table as a DataFrame with `slot` and `shard` columns."""
    owners = F.from_json(F.lit(json.dumps(fill_table(shards, size))), "array<string>")
    return spark.range(0, 1, 1, 1).select(F.posexplode(owners).alias("slot", "shard"))


def assign_shards(
    df: DataFrame,
    shards: Mapping[str, int],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot` and `shard` to every row, replacing any input columns with those names.

    Assignment depends only on the key cast to a string, so duplicate rows are co-located and a key keeps
    its shard when its column type is widened. Null keys share one slot. Empty input gives an empty result.
    """
    passthrough = df.drop("slot", "shard")
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int")
    )
    with_shard = with_slot.drop("shard").join(
        F.broadcast(lookup_table(df.sparkSession, shards, size)), "slot"
    )
    return with_shard.select(passthrough["*"], "slot", "shard")


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Write `df` to a new Parquet directory partitioned by `shard`, and return row and file counts per shard.

    The rebalance hint lets Spark split an oversized shard across several write tasks.
    """
    writer = df.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    files = written.select("shard", F.input_file_name().alias("file"))
    return files.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.count_distinct("file").alias("n_files")
    )


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Generate slots from an offset and stride hashed from `name`. A prime `size` ensures every slot is visited."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return (slot % size for slot in count(offset, stride))
