"""Compare the operators with brute-force implementations, using inputs that exercise the skew-handling code paths."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import combinations, groupby, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from feedloom.operators import joins
from feedloom.operators.cooccurrence import count_cooccurrence
from feedloom.operators.graphs import connected_components
from feedloom.operators.medians import weighted_median
from feedloom.operators.periods import build_validity_periods
from feedloom.operators.ranking import add_row_number, top_with_ties
from feedloom.reports.tags import related_tags, tag_importance
from feedloom.session import overridden
from feedloom.workspace import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    simulate_shuffle_loss,
    collect_rows,
    parse_utc,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_skewed_join_inputs(spark):
    """Return three skewed DataFrames and the expected rows of their inner join.

    Key 0 is hot with few distinct values, key 1 is hot on one side only, and some keys are null or unmatched.
    """
    rng = random.Random(3)
    sides = [
        [(0, rng.randrange(6)) for _ in range(size)]
        + [(rng.choice([None, *range(1, 20)]), n) for n in range(40)]
        for size in (30, 20, 12)
    ]
    sides[0] += [(1, n) for n in range(300)]
    dfs = [
        spark.createDataFrame(rows, f"ind bigint, v{side} int")
        for side, rows in enumerate(sides)
    ]
    joined = [
        (k, a, b, c)
        for k, a in sides[0]
        for j, b in sides[1]
        if k == j
        for i, c in sides[2]
        if i == k
    ]
    return dfs, [row for row in joined if row[0] is not None]


def test_fanout_join_returns_all_matches_and_splits_hot_key_across_partitions(spark):
    dfs, expected = make_skewed_join_inputs(spark)
    hot_keys = joins.find_hot_keys(dfs, rows_per_task=100)
    joined = joins.fanout_join(dfs, hot_keys)

    assert_same_rows(hot_keys.table.select("ind"), [(0,), (1,)])
    assert_same_rows(joined, expected)
    partition_sizes = Counter(
        collect_rows(joined.filter("ind = 0").select(F.spark_partition_id()))
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_fanout_join_handles_hot_keys_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    dfs, expected = make_skewed_join_inputs(spark)
    hot_keys = joins.find_hot_keys(dfs, rows_per_task=2)
    assert hot_keys.count > 5
    with overridden(spark, NO_BROADCAST):
        joined = joins.fanout_join(dfs, hot_keys)
        assert "Broadcast" not in get_executed_plan(joined)
    assert_same_rows(joined, expected)


@pytest.mark.parametrize(("sides", "copies"), [(2, 2000), (3, 200)])
def test_fanout_join_evenly_distributes_duplicates_from_one_partition(
    spark, sides, copies
):
    dfs = [
        spark.range(0, copies, 1, 1).selectExpr("id * 0 AS ind", f"'same' AS v{side}")
        for side in range(sides)
    ]
    with overridden(spark, NO_BROADCAST):
        partition_sizes = dict(
            collect_rows(joins.fanout_join(dfs).groupBy(F.spark_partition_id()).count())
        )
    assert sum(partition_sizes.values()) == copies**sides
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < 2 * copies**sides / 8
    )


def test_fanout_join_is_correct_after_executor_loss(spark):
    dfs, expected = make_skewed_join_inputs(spark)
    with overridden(spark, NO_BROADCAST):
        joined_rdd = joins.fanout_join(
            dfs, joins.find_hot_keys(dfs, rows_per_task=100)
        ).rdd
    rows_before_loss = spark.sparkContext.runJob(joined_rdd, list, list(range(4)))
    simulate_shuffle_loss(spark)
    assert_same_rows(
        rows_before_loss
        + spark.sparkContext.runJob(joined_rdd, list, list(range(4, 8))),
        expected,
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS ind", "md5(string(id)) AS text"
    )
    lookup_df = (
        spark.range(1000)
        .groupBy((F.col("id") % 500).alias("ind"))
        .agg(F.max("id").alias("detail"))
    )
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with overridden(spark, NO_BROADCAST | skew_conf):
        joined = joins.lookup_join(df, lookup_df, how=how)
        assert "skew=true" in get_executed_plan(
            joined.groupBy("ind").agg(F.max(F.xxhash64(*joined.columns)))
        )


@pytest.mark.parametrize(
    ("declared_rows", "kept"), [(3, [2, 5]), (joins.MAX_BROADCAST_KEYS + 1, range(10))]
)
def test_prefilter_applies_only_when_increment_fits_broadcast_limit(
    spark, declared_rows, kept
):
    increment = spark.createDataFrame([(2,), (5,), (5,)], "id bigint")
    filtered = joins.prefilter_by_keys(
        spark.range(10), increment, ["id"], declared_rows
    )
    assert_same_rows(filtered, [(key,) for key in kept])


def test_weighted_median(spark):
    rng = random.Random(5)
    values = [
        None,
        -(2**31),
        -70_000,
        -1,
        0,
        65_535,
        65_536,
        65_537,
        2**31 - 1,
        *range(10, 300_000, 41_000),
    ]
    groups = {
        str(name): {v: rng.randint(1, 4) for v in rng.sample(values, rng.randint(1, 9))}
        for name in range(80)
    }
    groups |= {None: {10: 1, 20: 1, 30: 1, 40: 1, None: 9}, "nulls": {None: 2}}
    rows = [
        (name, value, weight)
        for name, histogram in groups.items()
        for value, weight in histogram.items()
    ]

    def compute_count_and_median(histogram):
        sorted_values = sorted(
            value for value in Counter(histogram).elements() if value is not None
        )
        return len(sorted_values), (
            sorted_values[(len(sorted_values) - 1) // 2] if sorted_values else None
        )

    medians = weighted_median(
        spark.createDataFrame(rows, "name string, v int, w bigint"), ["name"], "v", "w"
    )
    assert_same_rows(
        medians,
        [
            (name, *compute_count_and_median(histogram))
            for name, histogram in groups.items()
        ],
    )


def test_top_with_ties_keeps_ties_and_drops_all_null_groups(spark):
    rows = [
        ("a", "x", 5),
        ("a", "x", 5),
        ("a", None, 5),
        ("a", "y", 4),
        (None, "z", -1),
        ("b", "x", None),
    ]
    top = top_with_ties(
        spark.createDataFrame(rows, "g string, who string, v int"), ["g"], "v"
    )
    assert_same_rows(top, [("a", "x", 5), ("a", None, 5), (None, "z", -1)])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    numbers = random.Random(7).sample(range(100_000), 3000)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_number(
            spark.createDataFrame([(n,) for n in numbers], "n int"),
            [F.desc("n")],
            "place",
        )
    simulate_shuffle_loss(spark)
    assert numbered.rdd.getNumPartitions() == 8
    assert collect_rows(numbered) == list(
        enumerate(sorted(numbers, reverse=True), start=1)
    )


def test_validity_periods_span_day_boundaries(spark):
    rng = random.Random(11)
    start = parse_utc("2020-01-01")
    observations = [
        (owner, start + timedelta(hours=hour), rng.choice([1] * (1 + owner % 8) + [2]))
        for owner in range(40)
        for hour in sorted(rng.sample(range(200), rng.randint(1, 60)))
    ]
    expected = []
    for owner, rows in groupby(observations, key=lambda row: row[0]):
        runs = [
            (next(run)[1].replace(tzinfo=None), value)
            for value, run in groupby(rows, key=lambda row: row[2])
        ]
        expected += [
            (owner, begin, end, value)
            for (begin, value), (end, _) in pairwise([*runs, (None, None)])
        ]
    df = spark.createDataFrame(observations, "owner int, time timestamp, value int")
    assert_same_rows(build_validity_periods(df, "owner", "time", "value"), expected)


def test_connected_components_on_long_chain_star_and_small_graphs(spark):
    chain = range(1500)
    star = range(2000, 2400)
    cycle = [3000, 3001, 3002]
    edges = [
        *pairwise(chain),
        *((node, star[-1]) for node in star),
        *permutations(cycle, 2),
        (4001, 4000),
        (5000, 5000),
    ]
    components = defaultdict(set)
    for row in connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect():
        components[row.component].add(row.node)
    assert sorted(components.values(), key=min) == [
        set(chain),
        set(star),
        set(cycle),
        {4000, 4001},
    ]


@pytest.fixture(scope="module")
def tag_lists():
    """Return (post, tags) rows for many small posts and four large posts whose tags span several rows."""
    rng = random.Random(13)
    tags = [f"t{i}" for i in range(60)]
    small = [
        (rng.randrange(10, 120), rng.sample(tags[:30], rng.randint(0, 4)))
        for _ in range(150)
    ]
    return (
        small
        + [(post, rng.sample(tags, 9)) for post in range(4) for _ in range(5 + post)]
        + [(500, ["alone"])]
    )


def compute_tag_statistics(tag_lists):
    tags_by_post = defaultdict(set)
    for post, row_tags in tag_lists:
        tags_by_post[post].update(row_tags)
    pair_counts = Counter(
        pair for tags in tags_by_post.values() for pair in combinations(sorted(tags), 2)
    )
    return pair_counts, Counter(tag for tags in tags_by_post.values() for tag in tags)


def make_pins_df(spark, tag_lists):
    return spark.createDataFrame(
        [(post, ",".join(tags)) for post, tags in tag_lists],
        "ind bigint, tag_list string",
    )


def test_cooccurrence_counts_each_pair_once_across_small_and_large_groups(
    spark, tag_lists
):
    pair_counts, tag_counts = compute_tag_statistics(tag_lists)
    df = spark.createDataFrame(tag_lists, "group int, items array<string>")
    result = count_cooccurrence(df, partial(materialize, label="pairs"), block_size=6)
    all_pairs = spark.createDataFrame(
        list(combinations(sorted(tag_counts), 2)), "item_a string, item_b string"
    )
    actual_counts = (
        result.large.count_into(all_pairs)
        .union(result.pairs)
        .groupBy("item_a", "item_b")
        .sum()
    )
    assert_same_rows(
        actual_counts,
        [(*pair, pair_counts[pair]) for pair in combinations(sorted(tag_counts), 2)],
    )
    assert_same_rows(result.items, list(tag_counts.items()))


@pytest.mark.parametrize("large_groups", [1, 2, 5])
def test_large_groups_are_not_exploded_into_pairs(spark, large_groups):
    df = spark.range(20_000).selectExpr(
        f"id % {large_groups} AS group", "array('everywhere', string(id)) AS items"
    )
    result = count_cooccurrence(df, partial(materialize, label="pairs"))
    assert (
        result.pairs.isEmpty()
        and result.large.kind_pairs.count() <= 3 * large_groups + 1
    )


@pytest.mark.parametrize("block_size", [6, 1000])
def test_related_tags_are_independent_of_block_size(spark, tag_lists, block_size):
    pair_counts, tag_counts = compute_tag_statistics(tag_lists)
    expected = [
        (a, b, n, n / (tag_counts[a] + tag_counts[b] - n))
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]
    assert_same_rows(
        related_tags(make_pins_df(spark, tag_lists), block_size=block_size), expected
    )


@pytest.mark.parametrize("block_size", [6, 1000])
def test_pagerank_is_independent_of_block_size(spark, tag_lists, block_size):
    graph = defaultdict(dict)
    for (a, b), weight in compute_tag_statistics(tag_lists)[0].items():
        graph[a][b] = graph[b][a] = weight
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(10):
        contribs = {tag: scores[tag] / sum(graph[tag].values()) for tag in graph}
        scores = {
            tag: 0.15 / len(graph)
            + 0.85 * sum(contribs[v] * w for v, w in graph[tag].items())
            for tag in graph
        }
    ranked = tag_importance(make_pins_df(spark, tag_lists), block_size=block_size)
    assert_same_rows(ranked, [(tag, len(graph[tag]), scores[tag]) for tag in graph])
