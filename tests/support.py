"""Shared test helpers for comparing results, validating against DuckDB and injecting job failures."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from feedloom.sources.dataset import read_raw_tables
from feedloom.sources.landing import LandingZone
from tests.samples import SCHEMAS

# Each Hypothesis example runs a Spark job, so use a few examples that each hold a whole table of cases.
FEW_LARGE_EXAMPLES = settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to naive UTC datetimes."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def sort_for_comparison(rows):
    """Sort rows with a null-safe key that rounds floats so that precision noise does not affect the order."""

    def to_sort_key(value):
        return (
            ()
            if value is None
            else (round(value, 9) if isinstance(value, float) else value,)
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(to_sort_key, row)))


def assert_same_rows(actual, expected):
    actual = sort_for_comparison(
        actual if isinstance(actual, list) else collect_rows(actual)
    )
    expected = sort_for_comparison(
        expected if isinstance(expected, list) else collect_rows(expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_approx_equal(actual_row, expected_row)
    ]
    assert not mismatches, f"first difference: {mismatches[0]}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection


def assert_matches_sql(df, statement, data_dir):
    """Assert that `df` has the same column names, types and rows as DuckDB's result for `statement`."""
    expected = connect_duckdb(data_dir).sql(statement)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def landed(spark, data_dir, root):
    """Create a landing zone populated with the raw records from `data_dir`."""
    zone = LandingZone(spark, str(root))
    for entity, raw_df in read_raw_tables(spark, data_dir).items():
        partitioned_df = raw_df.withColumn(
            "partition", F.pmod(F.hash(*raw_df.columns), 3)
        )
        partitioned_df.write.partitionBy("partition").json(zone.topic_folder(entity))
    return zone


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def simulate_shuffle_loss(spark):
    """Unregister all shuffle output to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner, name, call=1, after=False):
    """Inject and expect a crash just before the `call`-th call to `owner.name`, or just after if `after` is set."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        should_crash = next(call_counter) == call
        result = original(*args, **kwargs) if after or not should_crash else None
        if should_crash:
            raise SimulatedCrash("stopped on purpose")
        return result

    with patch.object(owner, name, call_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _rows_approx_equal(actual, expected):
    return len(actual) == len(expected) and all(
        a == b
        or (
            isinstance(a, float)
            and isinstance(b, float)
            and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )
        for a, b in zip(actual, expected)
    )
