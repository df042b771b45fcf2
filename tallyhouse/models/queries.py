"""Entry points that train and apply models on a directory of staged tables.

Each saves its model and ``metrics.json`` to ``model_dir``, which must be a new directory. If it is
omitted, they are saved under the session's shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import FORECAST_START, SCORING_START
from tallyhouse.marts.buyers import buyer_profiles
from tallyhouse.models import (
    categories,
    delivery,
    demand,
    recommendations,
    reviews,
    segments,
)
from tallyhouse.schema import CUSTOMERS, ORDER_ITEMS, PRODUCTS, REVIEWS, SELLERS
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.staging import Staging


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    scoring_start: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual delivery hours for orders placed on or after ``scoring_start``."""
    folder = resolve_output_folder(spark, model_dir, "delivery-time")
    return delivery.predict_delivery_hours(
        _load_order_features(spark, data_dir), scoring_start, folder
    ).rows


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    scoring_start: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after ``scoring_start``."""
    folder = resolve_output_folder(spark, model_dir, "late-risk")
    return delivery.predict_late_risk(
        _load_order_features(spark, data_dir), scoring_start, folder
    ).rows


def review_text_model(
    spark: SparkSession,
    data_dir: str,
    scoring_start: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict from text alone the probability that each review created on or after ``scoring_start`` is negative."""
    folder = resolve_output_folder(spark, model_dir, "review-text")
    return reviews.predict_dissatisfaction(
        Staging(spark, data_dir).newest(REVIEWS), scoring_start, folder
    ).rows


def review_complaint_topics(
    spark: SparkSession, data_dir: str, topics: int = 5, model_dir: str | None = None
) -> DataFrame:
    """Return the dominant topic of each negative review."""
    folder = resolve_output_folder(spark, model_dir, "complaint-topics")
    return reviews.complaint_topics(
        Staging(spark, data_dir).newest(REVIEWS), folder, topics
    ).rows


def product_category_fill(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a category for each uncategorised or held-out product."""
    folder = resolve_output_folder(spark, model_dir, "category-fill")
    return categories.suggest_categories(
        Staging(spark, data_dir).newest(PRODUCTS), folder
    ).rows


def buyer_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value (RFM)."""
    staging = Staging(spark, data_dir)
    profiles = buyer_profiles(
        *staging.orders_with(ORDER_ITEMS), staging.newest(CUSTOMERS)
    )
    return segments.segment_buyers(
        profiles, resolve_output_folder(spark, model_dir, "buyer-segments")
    ).rows


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return forecast and actual units per category for the four weeks from ``start``."""
    staging = Staging(spark, data_dir)
    folder = resolve_output_folder(spark, model_dir, "demand-forecast")
    return demand.forecast_demand(
        *staging.orders_with(ORDER_ITEMS), staging.newest(PRODUCTS), start, folder
    ).rows


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    scoring_start: date = SCORING_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Recommend five products per buyer, excluding those they purchased before ``scoring_start``."""
    staging = Staging(spark, data_dir)
    folder = resolve_output_folder(spark, model_dir, "recommendations")
    purchases = recommendations.get_purchases(
        *staging.orders_with(ORDER_ITEMS), staging.newest(CUSTOMERS)
    )
    return recommendations.recommend(purchases, scoring_start, folder).rows


def _load_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = Staging(spark, data_dir)
    customers, sellers, products = map(staging.newest, (CUSTOMERS, SELLERS, PRODUCTS))
    return delivery.build_order_features(
        *staging.orders_with(ORDER_ITEMS), customers, sellers, products
    )
