"""Tests for the standard reports on a hand-computed example, and for reports with no exact SQL equivalent."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.entities import GEO, PIN, USER
from feedloom.operators.queries import sort_ascending, sort_descending
from feedloom.reports import estimates, posters, queries, sql, standard, views
from feedloom.reports.facts import Facts
from feedloom.reports.posts import Posts, ReportRules
from feedloom.session import overridden
from tests.samples import EXPECTED_EXAMPLE_REPORTS, make_example_tables, write_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)

FOLDERS = ["medium", "awkward", "empty"]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("worked"), make_example_tables())


@pytest.mark.parametrize("report", standard.STANDARD_REPORTS)
def test_standard_report_matches_worked_example(spark, worked, report):
    assert_same_rows(
        getattr(queries, report)(spark, worked), EXPECTED_EXAMPLE_REPORTS[report]
    )


def test_duplicate_rows_fan_out_in_joins(spark, worked):
    row_counts = [
        join(spark, worked).count()
        for join in (queries.join_pin_geo, queries.join_pin_geo_user)
    ]
    assert row_counts == [9, 13]
    assert queries.deduplicated_posts(spark, worked).count() == 6


@pytest.mark.parametrize(
    ("rules", "report", "expected"),
    [
        (
            ReportRules(dedupe=True),
            standard.users_joined_by_year,
            [(2015, 2), (2016, 1), (2020, 1)],
        ),
        (
            ReportRules(magnitudes=True),
            standard.top_country_by_followers,
            [("B", 2_000_000)],
        ),
        (
            ReportRules(markers=["A"]),
            standard.countries_by_max_followers,
            [(None, 10000), ("B", 40)],
        ),
        (
            ReportRules(strict_ages=True, age_bands=[(18, 50)]),
            standard.top_category_by_age_group,
            [("18-50", "art", 2), ("50+", "diy", 8), (None, "art", 1)],
        ),
    ],
    ids=["dedupe", "magnitudes", "markers", "ages"],
)
def test_applies_report_rules(spark, worked, rules, report, expected):
    assert_same_rows(
        report(Facts(Posts.in_folder(spark, worked, rules).facts)), expected
    )


def test_posts_view_contains_all_joined_rows(spark, data_folders):
    posts = Posts.in_folder(spark, data_folders["awkward"])
    views.register_views(posts)
    assert_matches_sql(
        spark.table("posts"), sql.JOIN_PIN_GEO_USER, data_folders["awkward"]
    )


@pytest.mark.parametrize("copies", [46, 47])
def test_views_are_consistent_across_hot_key_threshold(spark, tmp_path, copies):
    tables = {
        f"raw_{entity.name}": [{entity.key: 1}] * copies for entity in (PIN, GEO, USER)
    }
    views.register_views(Posts.in_folder(spark, write_folder(tmp_path, tables)))
    assert collect_rows(spark.sql("SELECT count(*) FROM posts")) == [(copies**3,)]
    assert collect_rows(
        spark.sql("SELECT count(*), bigint(sum(weight)) FROM post_labels")
    ) == [(1, copies**3)]


def test_year_range_is_configurable(spark, worked):
    counts_df = standard.category_counts_by_year(
        Facts(Posts.in_folder(spark, worked).facts), (2022, 2023)
    )
    assert collect_rows(counts_df) == [("art", 2022, 1), ("diy", 2023, 1)]


@pytest.mark.parametrize(
    ("query", "sort_key"),
    [
        (queries.category_counts_by_country, lambda row: (row[0] is not None, row[0])),
        (queries.top_category_by_country, lambda row: (row[0] is not None, row[0])),
        (
            sort_ascending,
            lambda row: (row[1] is not None, row[1], row[3] is not None, row[3]),
        ),
        (sort_descending, lambda row: (row[3] is None, -(row[3] or 0))),
        (queries.category_counts_by_year, lambda row: row[1]),
        (queries.countries_by_max_followers, lambda row: -row[1]),
        (queries.median_followers_by_age_group, lambda row: row[0]),
        (queries.median_followers_by_age_and_year, lambda row: row[:2]),
    ],
)
def test_row_order(spark, data_folders, query, sort_key):
    rows = collect_rows(query(spark, data_folders["medium"]))
    assert rows == sorted(rows, key=sort_key)


def test_heavily_duplicated_key_avoids_join_explosion(spark):
    """The key's 2.7e19 joined rows are too many to materialize and would overflow a 64-bit count."""
    key_expr = "if(id < 3000000, 0, id) AS ind"
    columns = {
        PIN: ["if(id < 1499999, 5, 9) AS follower_count"],
        GEO: [],
        USER: ["'50+' AS age_group"],
    }
    facts = Facts(
        lambda entity: spark.range(3_000_100).selectExpr(key_expr, *columns[entity])
    )
    assert collect_rows(standard.median_followers_by_age_group(facts)) == [("50+", 9)]


@pytest.mark.parametrize("age_groups", [1, 80])
def test_hot_key_with_many_follower_counts_is_distributed_across_partitions(
    spark, age_groups
):
    columns = {
        PIN: ["int(id) AS follower_count"],
        GEO: [],
        USER: [f"string(id % {age_groups}) AS age_group"],
    }
    facts = Facts(
        lambda entity: spark.range(300_000).selectExpr(
            "if(id < 100000, 0, id) AS ind", *columns[entity]
        )
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = facts.complete("follower_count", "age_group")
        _, counts, weights = zip(
            *collect_rows(
                df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("weight"))
            )
        )
    assert sum(weights) == 100_000**3 + 200_000
    assert max(counts) < 3 * sum(counts) / 8


@pytest.mark.parametrize("keys", [1, 2, 5])
def test_follower_history_avoids_join_explosion_on_hot_keys(spark, keys):
    """Joining 50,000 posters to 50,000 timestamps directly would produce hundreds of millions of rows."""
    df = spark.range(50_000).withColumn("ind", F.col("id") % keys)
    pin_df = df.selectExpr(
        "ind", "string(id) AS poster_name", "int(id) AS follower_count"
    )
    history = posters.build_follower_history(
        pin_df, df.selectExpr("ind", "timestamp_seconds(id * 1000) AS timestamp")
    )
    has_expected_interval = f"unix_seconds(valid_from) = follower_count % {keys} * 1000 AND valid_to IS NULL"
    assert collect_rows(history.groupBy(F.expr(has_expected_interval)).count()) == [
        (True, 50_000)
    ]


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_follower_history_is_independent_of_hot_key_threshold(
    spark, data_folders, folder
):
    posts = Posts.in_folder(spark, data_folders[folder])
    history = posters.build_follower_history(posts.pin, posts.geo, rows_per_task=5)
    assert_matches_sql(history, sql.POSTER_FOLLOWER_HISTORY, data_folders[folder])


@pytest.fixture(scope="module")
def hot_key(tmp_path_factory, data_folders):
    """Write a skewed dataset: three users and a third of pins and locations share a key but keep their other values."""
    tables = {}
    for entity, stride in ((PIN, 3), (GEO, 3), (USER, 1500)):
        rows = pq.read_table(
            f"{data_folders['medium']}/raw_{entity.name}.parquet"
        ).to_pylist()
        tables[f"raw_{entity.name}"] = [
            row if i % stride else row | {entity.key: 0} for i, row in enumerate(rows)
        ]
    return write_folder(tmp_path_factory.mktemp("hot_key"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "post_counts_cube",
        "poster_follower_history",
        "poster_profiles",
        "related_tags",
        "sql_view_category_ranks",
        "top_posters_by_country",
    ],
)
def test_reports_match_sql_on_skewed_data(spark, hot_key, name):
    assert_matches_sql(
        getattr(queries, name)(spark, hot_key), getattr(sql, name.upper()), hot_key
    )


def test_tied_posters_on_hot_key_are_distributed_across_partitions(spark):
    entity_dfs = {
        PIN: spark.range(30_000).selectExpr(
            "0L AS ind", "string(id) AS poster_name", "int(id % 2) AS follower_count"
        ),
        GEO: spark.range(40).selectExpr(
            "0L AS ind", "string(nullif(id, 0)) AS country"
        ),
        USER: spark.range(2).selectExpr("0L AS ind"),
    }
    facts = Facts(entity_dfs.get)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        row_counts = [
            count
            for _, count in collect_rows(
                facts.contenders().groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(row_counts) == 15_000 * 40
    assert max(row_counts) < sum(row_counts) / 3
    assert facts.most_followed().columns == ["country", "poster_name", "follower_count"]
    assert collect_rows(facts.most_followed().groupBy("follower_count").count()) == [
        (1, 15_000 * 40)
    ]


def test_export_preserves_sort_order_across_files(spark, data_folders, tmp_path):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        posters.export_by_followers(
            Posts.in_folder(spark, data_folders["medium"]).pin, f"{tmp_path}/list"
        )
    part_files = sorted(Path(tmp_path, "list").glob("*.parquet"))
    positions = [
        position
        for path in part_files
        for position in pq.read_table(path)["list_position"].to_pylist()
    ]
    assert len(part_files) > 1
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize("folder", [*FOLDERS, "hot key"])
def test_approx_distinct_posters_within_tolerance(spark, data_folders, hot_key, folder):
    data_dir = data_folders.get(folder, hot_key)
    exact = {
        row[:2]: row[2]
        for row in connect_duckdb(data_dir).sql(sql.DISTINCT_POSTERS).fetchall()
    }
    estimated = collect_rows(queries.approx_distinct_posters(spark, data_dir))
    assert_same_rows([row[:2] for row in estimated], list(exact))
    assert all(
        abs(row[2] - exact[row[:2]]) <= max(2, 0.05 * exact[row[:2]])
        for row in estimated
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_follower_quantiles_within_rank_tolerance(spark, data_folders, folder):
    exact = dict(
        connect_duckdb(data_folders[folder])
        .sql(sql.SORTED_FOLLOWERS_BY_CATEGORY)
        .fetchall()
    )
    estimated = collect_rows(
        queries.approx_follower_quantiles(spark, data_folders[folder])
    )
    assert_same_rows(
        [row[:2] for row in estimated],
        [(category, len(values)) for category, values in exact.items()],
    )
    for category, count, *quantiles in estimated:
        for percentile, quantile in zip((25, 50, 75, 90, 99), quantiles):
            rank = math.ceil(percentile * count / 100)
            tolerance = count // 1000
            assert quantile in (
                exact[category][max(rank - 1 - tolerance, 0) : rank + tolerance]
                or [None]
            )


def assert_heavy_hitters(estimated, exact, inverse_support):
    threshold = sum(exact.values()) / inverse_support
    assert {tag for tag, count in exact.items() if count >= threshold} <= set(estimated)
    assert all(
        exact[tag] >= threshold / 2 >= abs(count - exact[tag])
        for tag, count in estimated.items()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_tags(spark, data_folders, folder):
    exact = dict(connect_duckdb(data_folders[folder]).sql(sql.TAG_COUNTS).fetchall())
    assert_heavy_hitters(
        dict(collect_rows(queries.approx_frequent_tags(spark, data_folders[folder]))),
        exact,
        1000,
    )


def test_finds_frequent_tags_when_long_tail_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 8).selectExpr(
        "concat('rare', id, ',common', int(sqrt(id % 10000))) AS tag_list"
    )
    exact = dict(
        collect_rows(
            df.select(F.explode(F.split("tag_list", ","))).groupBy("col").count()
        )
    )
    estimated = dict(collect_rows(estimates.estimate_frequent_tags(df, one_in=200)))
    assert len(estimated) >= 50
    assert_heavy_hitters(estimated, exact, 200)
