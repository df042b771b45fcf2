"""Delivery time and late-delivery risk models, using features available at purchase time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    SECONDS_PER_HOUR,
    truncate_to_day,
    delay_days,
    delivery_seconds,
)
from tallyhouse.marts.building_blocks import with_customer
from tallyhouse.models.training import (
    ScoringResult,
    classify,
    fit_and_save,
    report_metrics,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.filesystem import Folder

_NUMERIC_FEATURES = (
    "promised_days",
    "zip_distance",
    "items_cnt",
    "top_freight",
    "weight_g",
)
_FEATURES = [
    *_NUMERIC_FEATURES,
    *[f"{name}_missing" for name in _NUMERIC_FEATURES],
    "same_state",
    "several_sellers",
    "customer_state",
    "seller_state",
]
_NUM_HASHED_FEATURES = 512
_RIDGE_REG_PARAM = 0.003
_MAX_DELIVERY_HOURS = 1e6


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Build purchase-time features and the labels ``actual_hours`` and ``is_late`` for orders with a purchase date.

    Zip prefixes are numbered by region, so the largest customer-to-seller difference is a proxy for distance.
    """
    enriched_items = lookup_join(
        items.select(
            "order_id", "order_item_id", "product_id", "seller_id", "freight_value"
        ),
        sellers.select(
            "seller_id",
            "seller_state",
            _parse_zip_prefix("seller_zip_code_prefix").alias("zip"),
        ),
        "seller_id",
    )
    enriched_items = lookup_join(
        enriched_items,
        products.select("product_id", "product_weight_g"),
        "product_id",
        skew_of=items,
    )
    shipments = enriched_items.groupBy("order_id").agg(
        F.count("*").alias("items_cnt"),
        F.max("freight_value").alias("top_freight"),
        F.sum("product_weight_g").alias("weight_g"),
        F.min("zip").alias("lowest_zip"),
        F.max("zip").alias("highest_zip"),
        F.max("seller_state").alias("seller_state"),
        (F.min("seller_state") == F.max("seller_state")).alias("one_state"),
        (F.min("seller_id") != F.max("seller_id")).alias("several_sellers"),
    )
    customer_zip = _parse_zip_prefix("customer_zip_code_prefix")
    orders_with_location = with_customer(
        orders.dropna(subset="order_purchase_ts"),
        customers,
        "customer_state",
        "customer_zip_code_prefix",
    )
    raw_features = orders_with_location.join(shipments, "order_id", "left").withColumns(
        {
            "purchase_date": truncate_to_day("order_purchase_ts"),
            "actual_hours": delivery_seconds() / SECONDS_PER_HOUR,
            "is_late": delay_days() > 0,
            "promised_days": F.datediff(
                "order_estimated_delivery_date", truncate_to_day("order_purchase_ts")
            ),
            "zip_distance": F.greatest(
                customer_zip - F.col("lowest_zip"), F.col("highest_zip") - customer_zip
            ),
            "same_state": F.col("one_state")
            & (F.col("seller_state") == F.col("customer_state")),
        }
    )
    log_features = {
        name: F.log1p(F.greatest(name, F.lit(0))) for name in _NUMERIC_FEATURES
    }
    missing_indicators = {
        f"{name}_missing": F.isnull(name).cast("double") for name in _NUMERIC_FEATURES
    }
    return raw_features.withColumns(log_features | missing_indicators).select(
        "order_id", "purchase_date", "actual_hours", "is_late", *_FEATURES
    )


def predict_delivery_hours(
    features: DataFrame, scoring_start: date, folder: Folder
) -> ScoringResult:
    """Train on delivered orders placed before ``scoring_start`` and predict delivery hours from that date on.

    Ridge regression on log hours targets the median, is robust to rare very slow deliveries, and
    is solved in one pass. The baseline always predicts the training median.
    """
    history_df, scoring_df = _split_train_scoring(features, scoring_start)
    train_df = history_df.dropna(subset="actual_hours").withColumn(
        "label", F.log(F.greatest("actual_hours", F.lit(1)))
    )
    median_hours = train_df.agg(F.percentile_approx("actual_hours", 0.5)).first()[0]
    if median_hours is None:
        predicted_hours = F.lit(None).cast("double")
    else:
        stages = [
            _build_feature_hasher(),
            LinearRegression(regParam=_RIDGE_REG_PARAM, solver="normal"),
        ]
        scoring_df = fit_and_save(stages, train_df, folder).transform(scoring_df)
        predicted_hours = F.least(F.exp("prediction"), F.lit(_MAX_DELIVERY_HOURS))
    predictions = scoring_df.select(
        "order_id", "actual_hours", predicted_hours.alias("predicted_hours")
    )
    metrics_df = predictions.agg(
        F.avg(F.abs(F.col("actual_hours") - F.col("predicted_hours"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col("actual_hours") - F.lit(median_hours))).alias(
            "baseline_error"
        ),
    )
    return report_metrics(predictions, metrics_df.first().asDict(), folder)


def predict_late_risk(
    features: DataFrame, scoring_start: date, folder: Folder
) -> ScoringResult:
    """Train a logistic regression on orders placed before ``scoring_start`` and score all orders from that date on."""
    stages = [
        _build_feature_hasher(),
        LogisticRegression(regParam=_RIDGE_REG_PARAM, tol=1e-4),
    ]
    result = classify(
        stages,
        *_split_train_scoring(features, scoring_start),
        "is_late",
        "late_probability",
        folder,
    )
    return result._replace(
        rows=result.rows.select("order_id", "is_late", "late_probability")
    )


def _split_train_scoring(
    features: DataFrame, scoring_start: date
) -> tuple[DataFrame, DataFrame]:
    features = checkpoint(features)
    is_train = F.col("purchase_date") < scoring_start
    return features.filter(is_train), features.filter(~is_train)


def _build_feature_hasher() -> FeatureHasher:
    """Build a feature hasher, which needs no list of states and handles nulls and unseen states."""
    return FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )


def _parse_zip_prefix(column: str) -> Column:
    return F.col(column).try_cast("int").cast("bigint")
