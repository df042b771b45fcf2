"""Delivery reports: delivery times, on-time performance and review scores."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import sum_counts
from tallyhouse.functions.money import rounded_ratio, total
from tallyhouse.functions.places import distance_km
from tallyhouse.functions.times import SECONDS_PER_HOUR, delay_days, delivery_seconds
from tallyhouse.marts.building_blocks import with_customer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.scratch import materialize

LOWEST_SCORE = 1
HIGHEST_LOW_SCORE = 2
HIGHEST_SCORE = 5


def compute_mean_delivery_hours(orders: DataFrame) -> DataFrame:
    """Return one row with the mean hours from purchase to delivery, rounded to two decimal places.

    Orders missing either timestamp are excluded.
    """
    durations = orders.select(delivery_seconds().cast("decimal(18,0)").alias("seconds"))
    mean_hours = rounded_ratio(F.sum("seconds"), F.count("seconds") * SECONDS_PER_HOUR)
    return durations.agg(mean_hours.cast("double").alias("avg_hours_to_deliver"))


def aggregate_by_route(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute delivery hours (mean, exact median, exact p90) and late order counts by seller and customer state.

    An order counts once for each state that it was shipped from.
    """
    delivered = _get_delivery_outcomes(orders).dropna(subset="seconds")
    shipped = lookup_join(
        items.select("order_id", "seller_id"),
        sellers.select("seller_id", "seller_state"),
        "seller_id",
    )
    origins = shipped.select("order_id", "seller_state").distinct()
    destinations = with_customer(delivered, customers, "customer_state")
    order_routes = lookup_join(
        origins, destinations, "order_id", "inner", skew_of=items
    )
    deliveries = materialize(
        order_routes.select(
            F.struct("seller_state", "customer_state").alias("route"),
            "seconds",
            "is_late",
        )
    )
    route_stats = deliveries.groupBy("route").agg(
        F.count("*").alias("orders_cnt"),
        F.avg("seconds").alias("avg"),
        F.count_if("is_late").alias("late_cnt"),
    )
    quantiles = exact_quantiles(
        deliveries,
        "route",
        "seconds",
        {"median": Fraction(1, 2), "p90": Fraction(9, 10)},
    )
    hour_columns = [
        (F.col(name) / SECONDS_PER_HOUR).alias(f"{name}_hours")
        for name in ("avg", "median", "p90")
    ]
    return route_stats.join(quantiles, "route").select(
        "route.*", "orders_cnt", *hour_columns, "late_cnt"
    )


def aggregate_by_distance_band(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    locations: DataFrame,
    band_km: int,
) -> DataFrame:
    """Aggregate item counts, freight, delivery hours and late items by seller-to-customer distance band.

    Distances are measured between zip prefix centroids. ``from_km`` is null if either location is unknown.
    """

    def geocode(df: DataFrame, role: str) -> DataFrame:
        addresses = df.select(
            f"{role}_id", F.col(f"{role}_zip_code_prefix").alias("zip_code_prefix")
        )
        centroids = locations.select(
            "zip_code_prefix", F.struct("lat", "lng").alias(f"{role}_point")
        )
        return lookup_join(addresses, centroids, "zip_code_prefix", "inner").drop(
            "zip_code_prefix"
        )

    destinations = with_customer(
        _get_delivery_outcomes(orders), geocode(customers, "customer"), "customer_point"
    )
    shipped = items.select("order_id", "order_item_id", "seller_id", "freight_value")
    shipped = lookup_join(shipped, geocode(sellers, "seller"), "seller_id")
    band_start_km = (
        F.floor(distance_km(F.col("seller_point"), F.col("customer_point")) / band_km)
        * band_km
    )
    return (
        lookup_join(shipped, destinations, "order_id", "inner", skew_of=items)
        .groupBy(band_start_km.cast("int").alias("from_km"))
        .agg(
            F.count("*").alias("items_cnt"),
            total("freight_value").alias("freight_sum"),
            (F.avg("seconds") / SECONDS_PER_HOUR).alias("avg_hours"),
            F.count_if("is_late").alias("late_items"),
        )
    )


def compute_seller_performance(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute each seller's sales, count of items handed to the carrier late, and order review metrics."""
    order_scores = (
        _filter_valid_scores(reviews)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews_cnt"), F.sum("review_score").alias("score_sum")
        )
    )
    outcomes = orders.select("order_id", "order_delivered_carrier_date").join(
        order_scores, "order_id", "left"
    )
    seller_items = items.dropna(subset="seller_id").select(
        "order_id", "seller_id", "shipping_limit_date", "price"
    )
    late_items = F.count_if(
        F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    )
    return (
        lookup_join(seller_items, outcomes, "order_id", "inner")
        .groupBy("seller_id", "order_id", "reviews_cnt", "score_sum")
        .agg(
            F.count("*").alias("items_cnt"),
            total("price").alias("revenue"),
            late_items.alias("late_items"),
        )
        .groupBy("seller_id")
        .agg(
            F.sum("items_cnt").alias("items_cnt"),
            F.count("*").alias("orders_cnt"),
            total("revenue").alias("revenue"),
            F.sum("late_items").alias("late_items"),
            sum_counts("reviews_cnt").alias("reviews_cnt"),
            F.try_divide(F.sum("score_sum"), F.sum("reviews_cnt")).alias(
                "avg_review_score"
            ),
        )
    )


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute review counts and the mean score by days of delay relative to the promised delivery date."""
    order_scores = (
        _filter_valid_scores(reviews)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews_cnt"),
            F.count_if(F.col("review_score") <= HIGHEST_LOW_SCORE).alias(
                "low_score_cnt"
            ),
            F.sum("review_score").alias("score_sum"),
        )
    )
    return (
        orders.join(order_scores, "order_id")
        .groupBy(delay_days().alias("delay_days"))
        .agg(
            F.sum("reviews_cnt").alias("reviews_cnt"),
            F.sum("low_score_cnt").alias("low_score_cnt"),
            (F.sum("score_sum") / F.sum("reviews_cnt")).alias("avg_review_score"),
        )
    )


def _get_delivery_outcomes(orders: DataFrame) -> DataFrame:
    is_late = (delay_days() > 0).alias("is_late")
    return orders.select(
        "order_id", "customer_id", delivery_seconds().alias("seconds"), is_late
    )


def _filter_valid_scores(reviews: DataFrame) -> DataFrame:
    return reviews.filter(F.col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE))
