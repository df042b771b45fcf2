"""Language-agnostic sentiment classification and topic modelling for review text."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.functions.times import truncate_to_day
from tallyhouse.marts.delivery import HIGHEST_LOW_SCORE, HIGHEST_SCORE, LOWEST_SCORE
from tallyhouse.models.training import (
    ScoringResult,
    classify_with,
    fit_and_save,
    report_metrics,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import REVIEWS
from tallyhouse.scratch import checkpoint, materialize
from tallyhouse.sources.filesystem import Folder

# A word is a sequence of letters, marks and digits, or a single symbol such as an emoji.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+|\p{So}"
_NO_WORDS_TOKEN = "<none>"
# Bias token added to every review when scoring. Its weight is the prior log-odds of a negative review.
_ANY_TEXT_TOKEN = ""
_TOPIC_BUCKETS = 1 << 16
_LEAST_WORD_WEIGHT = 0.01
_WORDS_PER_TOPIC = 6


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return reviews that have text, with the distinct ``words`` of their full title and message and an ``is_negative`` label."""
    text = F.concat_ws(" ", "review_comment_title", "review_comment_message")
    has_text = (F.col("review_comment_title") != "") | (
        F.col("review_comment_message") != ""
    )
    score = F.col("review_score")
    return reviews.filter(has_text).select(
        *REVIEWS.key,
        "review_score",
        truncate_to_day("review_creation_date").alias("creation_date"),
        F.when(
            score.between(LOWEST_SCORE, HIGHEST_SCORE), score <= HIGHEST_LOW_SCORE
        ).alias("is_negative"),
        F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
        ).alias("words"),
    )


def predict_dissatisfaction(
    reviews: DataFrame, scoring_start: date, folder: Folder
) -> ScoringResult:
    """Train a sentiment classifier on reviews created before ``scoring_start`` and score reviews from that date on.

    The model is naive Bayes, stored as a table of per-word weights and applied with a join.
    """
    words = F.when(F.array_size("words") > 0, F.col("words")).otherwise(
        F.lit([_NO_WORDS_TOKEN])
    )
    tokenized_df = checkpoint(tokenize_reviews(reviews)).withColumn("words", words)
    is_train = F.col("creation_date") < scoring_start
    train_df = tokenized_df.filter(is_train)
    scoring_df = tokenized_df.filter(~is_train)

    def fit_and_score(labelled_df: DataFrame) -> DataFrame:
        _fit_word_weights(labelled_df).write.parquet((folder / "model").path)
        return _score_reviews(
            scoring_df, reviews.sparkSession.read.parquet((folder / "model").path)
        )

    result = classify_with(
        fit_and_score,
        train_df,
        scoring_df,
        "is_negative",
        "negative_probability",
        folder,
    )
    return result._replace(
        rows=result.rows.select(*REVIEWS.key, "is_negative", "negative_probability")
    )


def complaint_topics(
    reviews: DataFrame, folder: Folder, topics: int = 5
) -> ScoringResult:
    """Return the dominant ``topic``, its weight and its top words for each negative review with text.

    Topics are found by latent Dirichlet allocation over all words, hashed into a fixed number of buckets.
    Words are weighted by how well they distinguish complaints from other reviews, so no stop-word list
    is needed. The topic columns are null only for reviews with no words.
    """
    tokenized_df = checkpoint(tokenize_reviews(reviews))
    complaints = tokenized_df.filter("is_negative")
    topic_distribution = F.lit(None).cast("array<double>")
    topic_labels = []
    if buckets := _collect_complaint_buckets(tokenized_df):
        bucket_ids, weights, most_frequent_words = map(list, zip(*buckets, strict=True))
        complaints = complaints.withColumn(
            "buckets", F.transform("words", _hash_bucket)
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            bucket_ids, inputCol="buckets", outputCol="counts"
        )
        scaler = ElementwiseProduct(
            scalingVec=weights, inputCol="counts", outputCol="features"
        )
        lda = LDA(
            k=topics,
            maxIter=15,
            subsamplingRate=1.0,
            learningOffset=1.0,
            optimizeDocConcentration=False,
            seed=1,
        )
        model = fit_and_save([vectorizer, scaler, lda], complaints, folder)
        topic_labels = _label_topics(
            model.stages[-1].topicsMatrix().toArray(), most_frequent_words
        )
        complaints = model.transform(complaints)
        topic_distribution = vector_to_array("topicDistribution")
    topic = (F.array_position("shares", F.col("topic_weight")) - 1).cast("int")
    predictions = checkpoint(
        complaints.withColumn("shares", topic_distribution)
        .withColumn("topic_weight", F.nullif(F.array_max("shares"), F.lit(0.0)))
        .select(
            *REVIEWS.key,
            "review_score",
            topic.alias("topic"),
            "topic_weight",
            F.get(F.lit(topic_labels).cast("array<string>"), topic).alias(
                "topic_words"
            ),
        )
    )
    metrics_df = predictions.agg(
        F.avg(F.col("topic").isNotNull().cast("int")).alias("share_with_topic")
    )
    return report_metrics(predictions, metrics_df.first().asDict(), folder)


def _fit_word_weights(labelled_df: DataFrame) -> DataFrame:
    """Compute per-word log-odds of a negative review with add-one smoothing. Decimals keep sums order-independent."""
    counts = materialize(_count_words_by_class(labelled_df))
    vocab_size, complaint_total, other_total = counts.agg(
        F.count("*"), F.sum("complaints"), F.sum("others")
    ).first()
    odds = (
        (F.col("complaints") + 1)
        / (F.col("others") + 1)
        * ((other_total + vocab_size) / (complaint_total + vocab_size))
    )
    prior = labelled_df.select(
        F.lit(_ANY_TEXT_TOKEN),
        F.count_if("is_negative") / F.count_if(~F.col("is_negative")),
    )
    all_odds = counts.select("word", odds.alias("odds")).union(prior)
    return all_odds.select("word", F.log("odds").cast("decimal(18,12)").alias("weight"))


def _score_reviews(tokenized_df: DataFrame, weights: DataFrame) -> DataFrame:
    words = tokenized_df.select(
        *REVIEWS.key,
        "is_negative",
        F.explode(F.array_append("words", _ANY_TEXT_TOKEN)).alias("word"),
    )
    probability = (1 / (1 + F.exp(-F.sum("weight")))).alias("negative_probability")
    return (
        lookup_join(words, weights, "word", "inner")
        .groupBy(*REVIEWS.key, "is_negative")
        .agg(probability)
    )


def _count_words_by_class(tokenized_df: DataFrame) -> DataFrame:
    """Count the negative (``complaints``) and non-negative (``others``) reviews containing each word."""
    grouped_words = tokenized_df.select(
        "is_negative", F.explode("words").alias("word")
    ).groupBy("word")
    return grouped_words.agg(
        F.count_if("is_negative").alias("complaints"),
        F.count_if(~F.col("is_negative")).alias("others"),
    )


def _label_topics(word_counts: np.ndarray, vocabulary: Sequence[str]) -> list[str]:
    """Label each topic with words that are frequent in it and rare in the others, given a word-by-topic matrix."""
    word_probs = word_counts / word_counts.sum(axis=0)
    scores = word_probs * np.log(word_probs / word_probs.mean(axis=1, keepdims=True))
    return [
        " ".join(vocabulary[i] for i in np.argsort(-topic_scores)[:_WORDS_PER_TOPIC])
        for topic_scores in scores.T
    ]


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(_TOPIC_BUCKETS)).cast("string")


def _collect_complaint_buckets(tokenized_df: DataFrame) -> list[Row]:
    """Collect each hash bucket that occurs in a complaint, with its weight and most frequent complaint word."""
    n_complaints, n_others = tokenized_df.agg(
        F.count_if("is_negative"), F.count_if(~F.col("is_negative"))
    ).first()
    repeat_cnt = F.sum("complaints") - 1
    expected_cnt = F.sum("others") * (n_complaints / max(n_others, 1))
    excess_ratio = F.greatest(
        F.try_divide(repeat_cnt - expected_cnt, repeat_cnt), F.lit(0.0)
    )
    buckets = _count_words_by_class(tokenized_df).groupBy(
        _hash_bucket(F.col("word")).alias("bucket")
    )
    bucket_stats = buckets.agg(
        F.greatest(excess_ratio**2, F.lit(_LEAST_WORD_WEIGHT)).alias("weight"),
        F.max(F.struct("complaints", "word")).alias("commonest"),
    )
    return sorted(
        bucket_stats.filter("commonest.complaints > 0")
        .select("bucket", "weight", "commonest.word")
        .collect()
    )
