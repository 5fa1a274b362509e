"""Discover topics in post text with latent Dirichlet allocation (LDA).

Categories are not a model input, and there are far fewer topics than categories, so each topic captures
vocabulary shared by several categories. Every pass reads all posts and no terms are dropped: terms are
hashed into a fixed number of features, and stop words are only down-weighted by IDF.

The model is fitted by variational Bayes (Hoffman, Blei and Bach, 2010). In each pass, tasks infer topic
mixtures for batches of posts, and Spark sums the per-topic sufficient statistics by feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.session import shuffle_partitions
from feedloom.workspace import ScratchSpace, materialize

_TERMS_PER_TOPIC = 8
# Summed over this many features, a larger prior would outweigh the data and let one topic dominate.
_FEATURE_PRIOR = 0.01
# Every update uses the full dataset, so little damping is needed.
_LEARNING_OFFSET, _LEARNING_DECAY = 1.0, 0.1
# A post's mixture has converged once its mean absolute change in one step is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3
# Maximum features per post for which float32 can resolve the convergence tolerance.
_SHORT_POST_LENGTH = 64
# Number of post features a task buffers at a time, and number per chunk sized to fit the CPU cache.
_LOT_FEATURES, _CACHED_FEATURES = 2**20, 2**15


def discover_topics(
    posts: DataFrame,
    count: int = 8,
    num_features: int = 2**16,
    num_passes: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Fit `count` topics to the output of `post_terms` and return one row per post and topic.

    Each row has the topic's `share` of the post and its `top_terms`. A post's shares sum to 1, and are
    uniform if the post has no terms.
    """
    distinct_posts = posts.select(KEY, "category").distinct()
    terms = posts.select(KEY, F.explode("terms").alias("term"))
    terms = terms.withColumn("feature", F.pmod(F.hash("term"), F.lit(num_features)))
    with ScratchSpace(posts.sparkSession) as scratch:
        vectors = scratch.save(_build_features(terms))
        if vectors.isEmpty():
            return _to_topic_shares(
                distinct_posts.withColumn("mix", F.lit(None).cast("array<double>")),
                [""] * count,
            )
        idf = _compute_idf(vectors, distinct_posts.count(), num_features)
        model = _fit_lda(vectors, idf, count, num_passes, seed)
        shared = posts.sparkSession.sparkContext.broadcast(
            (_compute_affinities(model), idf)
        )
        mixture_schema = vectors.select(
            KEY, F.lit(None).cast("array<double>").alias("mix")
        ).schema
        mixtures_df = distinct_posts.join(
            vectors.mapInArrow(partial(_infer_batch_mixtures, shared), mixture_schema),
            KEY,
            "left",
        )
        return _to_topic_shares(
            materialize(mixtures_df, "themes"), _label_topics(model, terms)
        )


def _build_features(terms: DataFrame) -> DataFrame:
    """Collect each post's distinct `features`, which caps the array at the feature count regardless of row count."""
    vectors = terms.groupBy(KEY).agg(
        F.sort_array(F.collect_set("feature")).alias("features")
    )
    # Posts are small but expensive to fit, so stop Spark from coalescing partitions by size.
    return vectors.repartition(shuffle_partitions(terms.sparkSession))


def _compute_idf(vectors: DataFrame, total_posts: int, num_features: int) -> np.ndarray:
    """Compute the inverse document frequency of each feature."""
    counts = (
        vectors.select(F.explode("features").alias("feature"))
        .groupBy("feature")
        .count()
        .toArrow()
    )
    weights = np.zeros(num_features)
    weights[counts["feature"].to_numpy()] = np.log(
        (total_posts + 1) / counts["count"].to_numpy()
    )
    return weights


def _fit_lda(
    vectors: DataFrame, idf: np.ndarray, count: int, num_passes: int, seed: int
) -> np.ndarray:
    """Fit the model and return each topic's Dirichlet parameters over the features."""
    model = np.random.default_rng(seed % 2**64).gamma(100, 1 / 100, (count, len(idf)))
    topic_cols = [f"theme_{topic}" for topic in range(count)]
    schema = ", ".join(["feature bigint", *(f"{topic} double" for topic in topic_cols)])
    for iteration in range(1, num_passes + 1):
        shared = vectors.sparkSession.sparkContext.broadcast(
            (_compute_affinities(model), idf)
        )
        stats_df = (
            vectors.mapInArrow(
                partial(_compute_sufficient_stats, shared, topic_cols), schema
            )
            .groupBy("feature")
            .sum(*topic_cols)
        )
        features, *sums = (column.to_numpy() for column in stats_df.toArrow())
        shared.unpersist()
        learning_rate = (_LEARNING_OFFSET + iteration) ** -_LEARNING_DECAY
        model = (1 - learning_rate) * model + learning_rate * _FEATURE_PRIOR
        model[:, features] += learning_rate * np.array(sums)
    return model


def _compute_affinities(model: np.ndarray) -> np.ndarray:
    """Compute each feature's likelihood per topic, relative to its likeliest topic and clipped to avoid underflow."""
    expected_log_prob = _digamma(model) - _digamma(model.sum(axis=1, keepdims=True))
    return np.maximum(np.exp(expected_log_prob - expected_log_prob.max(axis=0)), 1e-20)


def _digamma(values: np.ndarray) -> np.ndarray:
    """Approximate digamma to seven decimal places using its recurrence relation and asymptotic series."""
    shifted = values + 4
    inv_square = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    denominator = values * (values + 3)
    return series - (2 * values + 3) * (1 / denominator + 1 / (denominator + 2))


def _compute_sufficient_stats(
    shared: Broadcast, themes: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the weight assigned to each topic per feature over a partition's posts."""
    stats = np.zeros_like(shared.value[0])
    for _, features, affinities, weights in _iter_padded_blocks(*shared.value, batches):
        topic_weights = np.exp(_digamma(_infer_mixtures(affinities, weights)))
        ratios = weights / np.einsum("tfp,tp->fp", affinities, topic_weights)
        for topic_stats, topic_affinities, topic_weight in zip(
            stats, affinities, topic_weights
        ):
            topic_stats += np.bincount(
                features.ravel(),
                (topic_affinities * topic_weight * ratios).ravel(),
                len(topic_stats),
            )
    active_features = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch(
        {"feature": active_features, **dict(zip(themes, stats[:, active_features]))}
    )


def _infer_batch_mixtures(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for keys, _, affinities, weights in _iter_padded_blocks(*shared.value, batches):
        mixtures = _infer_mixtures(affinities, weights).astype(np.float64)
        shares = pa.FixedSizeListArray.from_arrays(
            (mixtures / mixtures.sum(axis=0)).T.ravel(), len(mixtures)
        )
        yield pa.record_batch({KEY: keys, "mix": shares.cast(pa.list_(pa.float64()))})


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered, feature_count = [], 0
    for batch in batches:
        buffered.append(batch)
        feature_count += len(batch["features"].flatten())
        if feature_count >= _LOT_FEATURES:
            yield pa.concat_batches(buffered)
            buffered, feature_count = [], 0
    if feature_count:
        yield pa.concat_batches(buffered)


def _iter_padded_blocks(
    affinities: np.ndarray, idf: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Bucket posts by length and yield their keys, plus features, affinities and weights with one column per post.

    Shorter posts are padded with zero-weight features.
    """
    tables_f64 = affinities, idf
    tables_f32 = [table.astype(np.float32) for table in tables_f64]
    for batch in _coalesce_batches(batches):
        lengths = batch["features"].value_lengths().to_numpy()
        flat_features = batch["features"].flatten().to_numpy()
        starts = np.cumsum(lengths) - lengths
        buckets = np.ceil(np.log2(lengths))
        for bucket in np.unique(buckets):
            rows = np.flatnonzero(buckets == bucket)
            positions = np.arange(lengths[rows].max())[:, None]
            features = flat_features.take(starts[rows] + positions, mode="clip")
            affinity_table, weights = (
                tables_f32 if len(positions) <= _SHORT_POST_LENGTH else tables_f64
            )
            weights = weights[features] * (positions < lengths[rows])
            yield batch[KEY].take(rows), features, affinity_table.take(
                features, axis=1
            ), weights


def _infer_mixtures(affinities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Iterate each post's topic mixture to convergence and return the Dirichlet parameters by topic and post."""
    num_topics, width, num_posts = affinities.shape
    mixtures = np.ones((num_topics, num_posts), affinities.dtype)
    is_active = np.ones(num_posts, bool)
    while len(active_indices := np.flatnonzero(is_active)):
        for chunk in np.array_split(
            active_indices, len(active_indices) * width // _CACHED_FEATURES + 1
        ):
            chunk_inputs = (
                table.take(chunk, axis=-1) for table in (affinities, weights, mixtures)
            )
            mixtures[:, chunk], is_active[chunk] = _update_mixtures(*chunk_inputs)
    return mixtures


def _update_mixtures(
    affinities: np.ndarray, weights: np.ndarray, mixtures: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update the mixtures until at least half have converged. Return them with a mask of the unconverged posts."""
    num_topics, num_posts = mixtures.shape
    is_active = np.ones(num_posts, bool)
    while 2 * np.count_nonzero(is_active) > num_posts:
        topic_weights = np.exp(_digamma(mixtures))
        ratios = weights / np.einsum("tfp,tp->fp", affinities, topic_weights)
        delta = (
            1 / num_topics
            + topic_weights * np.einsum("tfp,fp->tp", affinities, ratios)
            - mixtures
        ) * is_active
        mixtures += delta
        is_active = np.abs(delta).sum(axis=0) > num_topics * _CONVERGENCE_TOLERANCE
    return mixtures, is_active


def _label_topics(model: np.ndarray, terms: DataFrame) -> list[str]:
    """Label each topic with its highest-weighted features, each represented by its most frequent term."""
    top_features = np.argsort(-model, axis=1)[:, :_TERMS_PER_TOPIC].tolist()
    term_counts = (
        terms.filter(F.col("feature").isin(sum(top_features, [])))
        .groupBy("feature", "term")
        .count()
    )
    feature_to_term = dict(
        term_counts.groupBy("feature")
        .agg(F.max(F.struct("count", "term"))["term"])
        .collect()
    )
    return [
        ", ".join(
            feature_to_term[feature] for feature in topic if feature in feature_to_term
        )
        for topic in top_features
    ]


def _to_topic_shares(mixtures_df: DataFrame, labels: list[str]) -> DataFrame:
    shares = F.coalesce("mix", F.array_repeat(F.lit(1 / len(labels)), len(labels)))
    exploded = mixtures_df.select(
        KEY, "category", F.posexplode(shares).alias("theme", "share")
    )
    return exploded.withColumn("top_terms", F.get(F.lit(labels), "theme"))
