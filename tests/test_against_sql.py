"""Every query whose result SQL can state, against DuckDB running that SQL on the same tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from feedloom.catalog import PACKAGES, discover_queries
from feedloom.session import run_concurrently
from tests.support import assert_matches_sql


def find_queries_with_sql():
    for package in PACKAGES:
        if find_spec(f"feedloom.{package}.sql"):
            sql_module = import_module(f"feedloom.{package}.sql")
            for name, query in discover_queries(package).items():
                if hasattr(sql_module, name.upper()):
                    yield pytest.param(
                        query, getattr(sql_module, name.upper()), id=name
                    )


@pytest.fixture(scope="module")
def sessions(spark):
    """Create one session per dataset so that concurrent checks have isolated views and settings."""
    return {dataset: spark.newSession() for dataset in ("medium", "awkward", "empty")}


@pytest.mark.parametrize(("query", "statement"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, sessions, data_folders, query, statement):
    def check_dataset(dataset):
        assert_matches_sql(
            query(sessions[dataset], data_folders[dataset]),
            statement,
            data_folders[dataset],
        )

    run_concurrently(spark, check_dataset, sessions)
