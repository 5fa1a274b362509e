"""Tests for the physical plan properties that determine whether a query scales to much larger datasets."""

import re

import pytest

from feedloom.catalog import discover_queries
from feedloom.entities import PIN
from feedloom.operators.joins import drop_null_keys
from feedloom.reports import queries
from feedloom.reports.standard import STANDARD_REPORTS
from feedloom.session import overridden
from feedloom.sources.dataset import stream_records
from feedloom.streaming.ingest import cleaned

BATCH_QUERIES = (
    discover_queries("operators")
    | discover_queries("reports")
    | discover_queries("quality")
)


@pytest.fixture
def plan_of(spark, data_folders):
    """Return a helper that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""

    def get_plan(query):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return (
                query(spark, data_folders["small"])
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )

    return get_plan


@pytest.mark.parametrize("query", BATCH_QUERIES.values(), ids=BATCH_QUERIES)
def test_plan_has_no_cross_join_forced_broadcast_python_udf_or_unpartitioned_window(
    plan_of, query
):
    plan = plan_of(query)
    assert not re.search(
        "Cartesian|NestedLoop|BroadcastExchange|EvalPython|InPandas|InArrow", plan
    )
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*SinglePartition", plan)


@pytest.mark.parametrize("report", STANDARD_REPORTS)
def test_standard_reports_prune_columns_and_aggregate_before_shuffle(plan_of, report):
    plan = plan_of(getattr(queries, report))
    assert not re.search("title|description|tag_list|image_src|latitude", plan)
    nodes = re.findall(r"- (Exchange|HashAggregate|FileScan)", plan)
    assert all(
        nodes[i - 1] == "HashAggregate"
        for i, node in enumerate(nodes)
        if node == "FileScan"
    )


@pytest.mark.parametrize(
    "query", [queries.join_pin_geo_user, queries.deduplicated_posts]
)
def test_wide_rows_are_shuffled_only_once(plan_of, query):
    assert plan_of(query).count("Exchange") == 3


@pytest.mark.parametrize(
    "query", [queries.top_posters_by_country, queries.top_tags_by_category]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query))


def test_payload_is_parsed_once_when_filtering_on_its_fields(plan_of):
    plan = plan_of(
        lambda spark, data_dir: drop_null_keys(
            cleaned(stream_records(spark, data_dir, PIN), PIN)
        )
    )
    assert plan.count("from_json") == 1
