"""Predict categories from post text, to label the uncategorised pins that reports would otherwise drop.

The model is multinomial naive Bayes. Its vocabulary grows with the data, so it is stored as a table,
trained by aggregation and applied with a join. The vocabulary is never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedloom.entities import KEY
from feedloom.learning.holdout import held_out, report_score
from feedloom.learning.text import post_terms, count_terms
from feedloom.operators.joins import lookup_join, count_by_key
from feedloom.workspace import ScratchSpace, materialise

# Size limit for broadcasting the most frequent terms' weights. All other terms use a shuffle join.
_BROADCAST_BYTES = 2**25
_BYTES_PER_TERM, _BYTES_PER_WEIGHT = 128, 8


@dataclass(frozen=True)
class NaiveBayesModel:
    """Multinomial naive Bayes parameters, stored as two DataFrames.

    `categories` has one row per `category`, with its training post count (`posts`) and the log
    probability of a term never seen in that category (`unseen`).

    `terms` has one row per `term`, with a map (`gains`) from category to the term's log probability
    minus that category's `unseen` baseline.
    """

    categories: DataFrame
    terms: DataFrame

    def save(self, folder: str) -> NaiveBayesModel:
        return NaiveBayesModel(
            materialise(self.categories, f"{folder}/categories"),
            materialise(self.terms, f"{folder}/terms"),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NaiveBayesModel:
        return cls(
            spark.read.parquet(f"{folder}/categories"),
            spark.read.parquet(f"{folder}/terms"),
        )


def train_and_predict(pins_df: DataFrame, folder: str) -> DataFrame:
    """Train a model and predict a category for every post.

    Save the `model`, its `predictions` and its holdout accuracy under `folder`, which must be new.
    """
    with ScratchSpace(pins_df.sparkSession) as scratch:
        posts_df = scratch.save(with_split(post_terms(pins_df)))
        predictions_df = materialise(
            predict(train(posts_df).save(f"{folder}/model"), posts_df),
            f"{folder}/predictions",
        )
    report_score(accuracy(predictions_df), folder)
    return predictions_df


def label(pins_df: DataFrame, folder: str) -> DataFrame:
    """Predict categories for new pins using the model that `train_and_predict` saved in `folder`."""
    return predict(
        NaiveBayesModel.load(pins_df.sparkSession, f"{folder}/model"),
        post_terms(pins_df),
    )


def with_split(posts_df: DataFrame) -> DataFrame:
    """Add a `split` column (`train`, `test` or `unlabelled`) to the output of `post_terms`."""
    split = (
        F.when(F.isnull("category"), "unlabelled")
        .when(held_out(), "test")
        .otherwise("train")
    )
    return posts_df.withColumn("split", split)


def train(posts_df: DataFrame, smoothing: float = 0.3) -> NaiveBayesModel:
    """Fit the model on the `train` split, using its full vocabulary."""
    train_df = posts_df.filter(F.col("split") == "train")
    term_counts_df = count_terms(train_df, "category")
    gain_entry = F.struct("category", F.log1p(F.col("uses") / smoothing))
    terms_df = term_counts_df.groupBy("term").agg(
        F.map_from_entries(F.collect_list(gain_entry)).alias("gains")
    )

    vocab_size = F.greatest(
        term_counts_df.agg(F.count_distinct("term")).scalar(), F.lit(1)
    )
    totals_df = train_df.groupBy("category").agg(
        F.count_distinct(KEY).alias("posts"), F.sum(F.size("terms")).alias("uses")
    )
    unseen_log_prob = F.log(smoothing / (F.col("uses") + smoothing * vocab_size))
    return NaiveBayesModel(
        totals_df.select("category", "posts", unseen_log_prob.alias("unseen")), terms_df
    )


def predict(model: NaiveBayesModel, posts_df: DataFrame) -> DataFrame:
    """Return one row per post, replacing `terms` with `predicted_category`.

    Out-of-vocabulary terms are ignored. Posts with no known terms get the most frequent category,
    or null if the model has no categories. Ties go to the category that sorts first.
    """
    categories = sorted(model.categories.collect())
    unique_posts_df = posts_df.drop("terms").distinct()
    if not categories:
        return unique_posts_df.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )

    log_likelihoods = [
        F.sum(F.col("uses") * F.col("weights")[i]) for i in range(len(categories))
    ]
    likelihoods_df = (
        _join_term_weights(model.terms, categories, posts_df)
        .groupBy(KEY)
        .agg(F.array(*log_likelihoods).alias("fit"))
    )
    prior_counts = F.lit([row.posts for row in categories])
    scores = F.zip_with(
        prior_counts,
        F.coalesce("fit", F.array()),
        lambda count, log_lik: F.log(count) + F.zeroifnull(log_lik),
    )
    best_index = F.array_position("scores", F.array_max("scores")).cast("int")
    prediction = F.element_at(
        F.lit([row.category for row in categories]), best_index
    ).alias("predicted_category")
    return (
        unique_posts_df.join(likelihoods_df, KEY, "left")
        .withColumn("scores", scores)
        .select(*unique_posts_df.columns, prediction)
    )


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the post count and prediction accuracy for the `test` split."""
    is_correct = (F.col("predicted_category") == F.col("category")).cast("double")
    test_df = predictions_df.filter(F.col("split") == "test")
    return test_df.agg(
        F.count("*").alias("test_posts"), F.avg(is_correct).alias("accuracy")
    )


def _join_term_weights(
    terms_df: DataFrame, categories: list[Row], posts_df: DataFrame
) -> DataFrame:
    """Join each post's in-vocabulary term counts (`uses`) to their per-category log probabilities (`weights`).

    A post's rows stay in one partition, so partial aggregation sums them before any weights are shuffled.
    """
    gains = [
        F.coalesce(F.try_element_at("gains", F.lit(row.category)), F.lit(0.0))
        for row in categories
    ]
    weights = F.array(
        *(gain + row.unseen for gain, row in zip(gains, categories))
    ).alias("weights")
    frequent_df, rare_df = _split_terms_by_frequency(
        terms_df,
        _BROADCAST_BYTES // (_BYTES_PER_TERM + _BYTES_PER_WEIGHT * len(categories)),
    )
    tokens_df = posts_df.select(KEY, F.explode("terms").alias("term"))
    frequent_joined_df = tokens_df.join(
        F.broadcast(frequent_df.select("term", weights)), "term"
    ).withColumn("uses", F.lit(1))
    unmatched_df = count_by_key(
        tokens_df.join(F.broadcast(frequent_df.select("term")), "term", "left_anti"),
        "term",
        name="uses",
    )
    rare_joined_df = (
        lookup_join(unmatched_df, rare_df.hint("merge"), "term")
        .select(KEY, "uses", "gains")
        .hint("rebalance", KEY)
    )
    return frequent_joined_df.select(KEY, "uses", "weights").union(
        rare_joined_df.select(KEY, "uses", weights)
    )


def _split_terms_by_frequency(
    terms_df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into the most frequent training terms (at most `limit`) and the rest."""
    frequency = F.aggregate(
        F.map_values("gains"), F.lit(0.0), lambda acc, gain: acc + F.expm1(gain)
    )
    frequency_bucket = F.ceil(4 * F.log1p(frequency))
    min_bucket, cumulative_count = 0, 0
    for bucket, count in sorted(
        terms_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (cumulative_count := cumulative_count + count) > limit:
            min_bucket = bucket + 1
            break
    return terms_df.filter(frequency_bucket >= min_bucket), terms_df.filter(
        frequency_bucket < min_bucket
    )
