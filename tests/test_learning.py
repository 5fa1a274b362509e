"""Tests for the ML models using held-out posts, NumPy reference results, and inputs too small to train on."""

import json
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedloom.learning import (
    classifier,
    clusters,
    queries,
    recommender,
    regression,
    themes,
)
from feedloom.learning.text import post_terms
from feedloom.operators.sql import CLEAN_PIN, CLEAN_USER
from feedloom.session import overridden
from feedloom.workspace import checkpoint
from tests.support import assert_same_rows, connect_duckdb, collect_rows, parse_utc

TEXT_SCHEMA = (
    "ind bigint, category string, title string, description string, tag_list string"
)


@pytest.mark.parametrize(
    ("folder", "least_accuracy"), [("medium", 0.7), ("awkward", 0), ("empty", 0)]
)
def test_classifier_labels_every_post(spark, data_folders, folder, least_accuracy):
    labelled = collect_rows(queries.category_classifier(spark, data_folders[folder]))
    posts_sql = f"""SELECT ind, min(category), if(min(category) IS NULL, 'unlabelled', if(ind % 5 = 0, 'test', 'train'))
        FROM ({CLEAN_PIN}) WHERE ind IS NOT NULL GROUP BY ind"""
    assert_same_rows(
        [row[:3] for row in labelled],
        connect_duckdb(data_folders[folder]).sql(posts_sql).fetchall(),
    )

    train_categories = {
        category for _, category, split, _ in labelled if split == "train"
    }
    is_correct = [
        category == predicted
        for _, category, split, predicted in labelled
        if split == "test"
    ]
    assert {row[3] for row in labelled} <= train_categories
    assert sum(is_correct) >= least_accuracy * len(is_correct)


def test_saved_classifier_labels_new_pins_without_test_set_leakage(spark, tmp_path):
    pins = [
        (1, "tea", "Green tea", None, "Leaf"),
        (2, "tea", None, "tea", None),
        (3, "art", "oil", "paint", "Brush"),
    ]
    pins.append((5, "hidden", "unseen", None, None))
    classifier.train_and_predict(
        spark.createDataFrame(pins, TEXT_SCHEMA), str(tmp_path)
    )
    assert json.loads((tmp_path / "score.json").read_text()) == {
        "test_posts": 1,
        "accuracy": 0.0,
    }

    new_pins = [
        (11, None, None, "filler " * 20 + "PAINT " * 20, " brush"),
        (12, None, None, None, None),
    ]
    predictions = classifier.label(
        spark.createDataFrame(pins + new_pins, TEXT_SCHEMA), str(tmp_path)
    )
    labels = dict(collect_rows(predictions.select("ind", "predicted_category")))
    assert (labels[11], labels[12]) == ("art", "tea") and labels[5] != "hidden"


def test_post_terms_include_every_distinct_row_of_a_post(spark):
    pins = spark.createDataFrame(
        [(1, "tea", None, None, "a,b")] * 2 + [(1, None, None, None, "z")], TEXT_SCHEMA
    )
    assert_same_rows(post_terms(pins), [(1, "tea", ["#a", "#b"]), (1, "tea", ["#z"])])


def test_classifier_uses_rare_terms_in_large_vocabulary(spark):
    """Each of 100,000 tags appears in one training post, and about 1,000 also appear in a test post."""
    column_exprs = [
        "string(id % 2) AS category",
        "'' AS title",
        "'' AS description",
        "string(id) AS tag_list",
    ]
    pins = spark.range(100_000).selectExpr("5 * id + 1 AS ind", *column_exprs)
    pins = pins.union(
        spark.range(0, 100_000, 99).selectExpr("5 * id AS ind", *column_exprs)
    )
    posts = classifier.with_split(post_terms(pins))
    assert (
        classifier.accuracy(classifier.predict(classifier.train(posts), posts))
        .first()
        .accuracy
        == 1
    )


@pytest.mark.parametrize(
    "room", [0, 400, 2**25], ids=["no term", "the commonest term", "all terms"]
)
def test_classifier_broadcasts_frequent_terms_and_scores_all_terms(
    spark, monkeypatch, capsys, room
):
    monkeypatch.setattr(classifier, "_BROADCAST_BYTES", room)
    pins = [
        (1, "tea", "green " * 9, "leaf", None),
        (2, "art", "oil", None, None),
        (3, "art", "ink", None, None),
    ]
    pins += [
        (5, None, "green", None, None),
        (10, None, "green", "oil oil", None),
        (15, None, "unseen", None, None),
    ]
    posts = classifier.with_split(post_terms(spark.createDataFrame(pins, TEXT_SCHEMA)))
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions = classifier.predict(classifier.train(posts), posts).select(
            "ind", "predicted_category"
        )
        predictions.explain()
        assert dict(collect_rows(predictions)) == {
            1: "tea",
            2: "art",
            3: "art",
            5: "tea",
            10: "art",
            15: "art",
        }
    assert "BroadcastHashJoin [term" in capsys.readouterr().out


def test_prediction_is_null_without_training_posts(spark):
    posts = classifier.with_split(
        post_terms(spark.createDataFrame([(5, "tea", "a", "b", "c")], TEXT_SCHEMA))
    )
    assert collect_rows(classifier.predict(classifier.train(posts), posts)) == [
        (5, "tea", "test", None)
    ]


@pytest.mark.parametrize(
    ("folder", "least_gain"), [("medium", 2), ("awkward", 0), ("empty", 0)]
)
def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_folders, folder, least_gain
):
    interactions_sql = f"SELECT DISTINCT ind, poster_name, category FROM ({CLEAN_PIN})"
    train = defaultdict(set)
    held_out = defaultdict(set)
    for key, poster, category in (
        connect_duckdb(data_folders[folder]).sql(interactions_sql).fetchall()
    ):
        if None not in (key, poster, category):
            (train if key % 5 else held_out)[poster].add(category)
    poster_counts = Counter(category for seen in train.values() for category in seen)
    ranked = sorted(
        poster_counts, key=lambda category: (-poster_counts[category], category)
    )
    baseline = {
        poster: [category for category in ranked if category not in seen][:3]
        for poster, seen in train.items()
    }

    recommendations = collect_rows(
        queries.category_recommendations(spark, data_folders[folder])
    )
    expected_ranks = [
        (poster, i + 1) for poster, top_k in baseline.items() for i in range(len(top_k))
    ]
    assert_same_rows([row[:2] for row in recommendations], expected_ranks)
    assert len({(poster, category) for poster, _, category in recommendations}) == len(
        recommendations
    )
    assert all(
        category in poster_counts and category not in train[poster]
        for poster, _, category in recommendations
    )
    hits = sum(category in held_out[poster] for poster, _, category in recommendations)
    assert hits >= least_gain * sum(
        len(held_out[poster].intersection(top_k)) for poster, top_k in baseline.items()
    )


def test_recommender_falls_back_to_popular_categories_and_computes_hit_rate(spark):
    def make_interactions(**categories_by_poster):
        rows = [
            (poster, category, 1)
            for poster, categories in categories_by_poster.items()
            for category in categories
        ]
        return spark.createDataFrame(
            rows, "poster_name string, category string, posts bigint"
        )

    train = make_interactions(ann="a", bob="ae", cy="bc", dee="bc", eve="b", fay="d")
    recs = recommender.recommend_categories(train, checkpoint)
    assert [
        row[2] for row in sorted(collect_rows(recs.filter("poster_name = 'ann'")))
    ] == ["e", "b", "c"]
    assert collect_rows(
        recommender.hit_rate(recs, train, make_interactions(ann="adez", stranger="a"))
    ) == [(2, 1, 0.5)]


def test_clusters_are_compact_and_points_are_assigned_to_nearest_centroid(
    spark, data_folders
):
    rows = collect_rows(queries.location_clusters(spark, data_folders["medium"]))
    valid_filter = "ind IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
    statement = (
        f"SELECT DISTINCT ind, latitude, longitude FROM raw_geo WHERE {valid_filter}"
    )
    assert_same_rows(
        [row[:3] for row in rows],
        connect_duckdb(data_folders["medium"]).sql(statement).fetchall(),
    )

    centroids = sorted({row[3:] for row in rows})
    assert [centroid[0] for centroid in centroids] == list(range(20))
    points = np.array([row[1:3] for row in rows])
    squared_distances = ((points[:, None] - np.array(centroids)[None, :, 1:]) ** 2).sum(
        axis=2
    )
    assert squared_distances.argmin(axis=1).tolist() == [row[3] for row in rows]
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.015 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("positions", [0, 3, 20, 21, 200])
def test_cluster_count_is_min_of_k_and_distinct_positions(spark, positions):
    """The positions are very close together, and most points are duplicates of the first one."""
    rows = [(i * 1e-4, 0.0) for i in range(positions)]
    points = spark.createDataFrame(
        rows + rows[:1] * 1000, "latitude double, longitude double"
    )
    assignments = clusters.assign_clusters(points, clusters.fit_centroids(points))
    assert assignments.select("cluster_id").distinct().count() == min(positions, 20)


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_regression_matches_numpy_least_squares(spark, data_folders, folder):
    statement = f"""SELECT 1, age, joined - 2015, ln(1.0 + follower_count)
        FROM (SELECT DISTINCT ind, follower_count, age, year(date_joined) AS joined
              FROM ({CLEAN_PIN}) JOIN ({CLEAN_USER}) USING (ind))
        WHERE follower_count >= 0 AND age BETWEEN 18 AND 100 AND joined BETWEEN 2015 AND 2020"""
    examples = np.array(
        connect_duckdb(data_folders[folder]).sql(statement).fetchall(), dtype=float
    )
    coefficients, (residual_sum_squares,), _, _ = np.linalg.lstsq(
        examples[:, :3], examples[:, 3]
    )
    r_squared = 1 - residual_sum_squares / (examples[:, 3].var() * len(examples))
    fit = queries.follower_regression(spark, data_folders[folder])
    assert_same_rows(fit, [(len(examples), *coefficients, r_squared)])


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], (0, None, None, None, None)),
        ([(5, 20, 2015), (9, 23, 2016), (2, 29, 2018)], (3, None, None, None, None)),
        ([(5, 20, 2015), (9, 20, 2015), (2, 20, 2015)], (3, None, None, None, None)),
        (
            [(9, 20, 2015), (9, 23, 2016), (9, 29, 2016)],
            (3, np.log(10), 0.0, 0.0, None),
        ),
    ],
    ids=["no examples", "on one line", "on one point", "followers never vary"],
)
def test_regression_handles_degenerate_inputs(spark, examples, expected):
    rows = [
        (key, followers, age, parse_utc(f"{year}-06-01"))
        for key, (followers, age, year) in enumerate(examples)
    ]
    posts = spark.createDataFrame(
        rows, "ind bigint, follower_count int, age bigint, date_joined timestamp"
    )
    assert_same_rows(regression.fit_follower_regression(posts, posts), [expected])


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_topics_are_discovered_across_categories(spark, seed):
    rng = np.random.default_rng(1)
    words = [[f"{topic}{i}" for i in range(60)] for topic in ("winter", "budget")]
    pins = [
        (
            key,
            f"category {key % 3}",
            " ".join(rng.choice(words[key % 2], 8)),
            "the",
            None,
        )
        for key in range(600)
    ]
    rows = collect_rows(
        themes.discover_topics(
            post_terms(spark.createDataFrame(pins, TEXT_SCHEMA)), count=2, seed=seed
        )
    )

    dominant_topics = [
        (key % 2, terms[:6]) for key, _, _, share, terms in rows if share > 0.8
    ]
    assert len(dominant_topics) > 570 and set(dominant_topics) == {
        (0, "winter"),
        (1, "budget"),
    }


@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_topic_shares_sum_to_one_for_every_post(spark, data_folders, folder):
    totals = (
        queries.post_topic_discovery(spark, data_folders[folder])
        .groupBy("ind")
        .sum("share")
    )
    keys = connect_duckdb(data_folders[folder]).sql(
        'SELECT DISTINCT "index" FROM raw_pin WHERE "index" IS NOT NULL'
    )
    assert_same_rows(totals, [(key, 1.0) for (key,) in keys.fetchall()])


def test_topics_are_independent_of_partitioning(spark):
    rng = np.random.default_rng(1)
    rows = [
        (key, None, [f"{key % 2} {word}" for word in rng.integers(200, size=5 + key)])
        for key in range(120)
    ]
    posts = spark.createDataFrame(
        rows, "ind bigint, category string, terms array<string>"
    )

    def compute_shares(num_partitions):
        with overridden(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return [
                row.share
                for row in themes.discover_topics(posts, count=2)
                .sort("ind", "theme")
                .collect()
            ]

    assert compute_shares("1") == pytest.approx(compute_shares("3"), abs=1e-5)


def test_batched_topic_inference_matches_per_post_inference():
    rng = np.random.default_rng(1)
    affinities = rng.random((3, 6, 40))
    weights = 5 * rng.random((6, 40))
    assert themes._digamma(np.array([0.5, 1, 10])) == pytest.approx(
        [-1.963510026, -0.577215665, 2.251752589]
    )
    for affinity, weight, batched_gamma in zip(
        affinities.T, weights.T, themes._infer_mixtures(affinities, weights).T
    ):
        prev_gamma, gamma = np.zeros(3), np.ones(3)
        while np.abs(gamma - prev_gamma).mean() > 1e-3:
            exp_digamma = np.exp(themes._digamma(gamma))
            prev_gamma = gamma
            gamma = 1 / 3 + exp_digamma * (weight / (affinity @ exp_digamma) @ affinity)
        assert batched_gamma == pytest.approx(gamma)
