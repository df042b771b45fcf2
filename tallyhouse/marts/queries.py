"""Report entry points that read from a directory of staged tables.

When joined to orders, items, payments and reviews are read from the same batch as the latest orders.
Every other table is read from its own latest batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.core.queries import dim_location
from tallyhouse.defaults import LOAD_DATE
from tallyhouse.marts import buyers, delivery, products, revenue, sketches
from tallyhouse.schema import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tallyhouse.scratch import new_scratch_folder
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category, labelled in English."""
    staging = Staging(spark, data_dir)
    return revenue.aggregate_by_category_label(
        *map(staging.newest, (ORDER_ITEMS, PRODUCTS, CATEGORY_TRANSLATION))
    )


def daily_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily order counts and revenue with rolling seven-day and cumulative totals."""
    daily_sales = revenue.daily_sales(
        *Staging(spark, data_dir).orders_with(ORDER_ITEMS)
    )
    return Warehouse.scratch(spark).publish(revenue.DAILY_SALES, daily_sales).read()


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts by month, customer state and category, with all subtotals."""
    staging = Staging(spark, data_dir)
    return revenue.build_revenue_cube(
        *staging.orders_with(ORDER_ITEMS),
        staging.newest(CUSTOMERS),
        staging.newest(PRODUCTS),
    )


def top_products(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold."""
    return products.get_best_selling_products(
        Staging(spark, data_dir).newest(ORDER_ITEMS), top_n
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category."""
    staging = Staging(spark, data_dir)
    return products.get_top_products_per_category(
        staging.newest(ORDER_ITEMS), staging.newest(PRODUCTS), top_n
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products by revenue and assign ABC classes by cumulative revenue share."""
    return products.assign_abc_classes(Staging(spark, data_dir).newest(ORDER_ITEMS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their lift."""
    return products.find_copurchase_pairs(Staging(spark, data_dir).newest(ORDER_ITEMS))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph, for choosing cross-sell anchor products."""
    return products.compute_copurchase_centrality(
        Staging(spark, data_dir).newest(ORDER_ITEMS)
    )


def avg_delivery_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hours from purchase to delivery."""
    return delivery.compute_mean_delivery_hours(Staging(spark, data_dir).newest(ORDERS))


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery times and late delivery counts by seller state and customer state."""
    staging = Staging(spark, data_dir)
    return delivery.aggregate_by_route(
        *staging.orders_with(ORDER_ITEMS),
        staging.newest(SELLERS),
        staging.newest(CUSTOMERS),
    )


def delivery_by_distance(
    spark: SparkSession,
    data_dir: str,
    band_km: int = 100,
    locations: DataFrame | None = None,
) -> DataFrame:
    """Return freight, delivery times and late item counts by seller-to-customer distance band.

    If ``locations`` is not provided, the location dimension is built from the geolocation data in ``data_dir``.
    """
    staging = Staging(spark, data_dir)
    locations = dim_location(spark, data_dir) if locations is None else locations
    return delivery.aggregate_by_distance_band(
        *staging.orders_with(ORDER_ITEMS),
        staging.newest(SELLERS),
        staging.newest(CUSTOMERS),
        locations,
        band_km,
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, late shipment counts and review scores for each seller."""
    return delivery.compute_seller_performance(
        *Staging(spark, data_dir).orders_with(ORDER_ITEMS, REVIEWS)
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review scores by the number of days an order was delivered early or late."""
    return delivery.aggregate_scores_by_delay(
        *Staging(spark, data_dir).orders_with(REVIEWS)
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention for monthly cohorts of first-time buyers."""
    staging = Staging(spark, data_dir)
    return buyers.compute_cohort_retention(
        staging.newest(ORDERS), staging.newest(CUSTOMERS)
    )


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each buyer."""
    staging = Staging(spark, data_dir)
    return buyers.compute_rfm_scores(
        buyers.buyer_profiles(
            *staging.orders_with(ORDER_ITEMS), staging.newest(CUSTOMERS)
        )
    )


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer IDs that are linked by customer record corrections across batches."""
    return buyers.resolve_buyer_identities(Staging(spark, data_dir).table(CUSTOMERS))


def approx_buyers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a buyer sketch per category and month, then estimate distinct buyers from the stored sketches."""
    staging = Staging(spark, data_dir)
    sketch_table = Warehouse.scratch(spark).mart_table(sketches.BUYER_SKETCHES)
    sketch_table.replace(
        sketches.buyer_sketches(
            *staging.orders_with(ORDER_ITEMS),
            staging.newest(CUSTOMERS),
            staging.newest(PRODUCTS),
        )
    )
    return sketches.estimate_distinct_buyers(sketch_table.read())


def approx_delivery_quantiles(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Estimate delivery-time percentiles for each batch and purchase month."""
    return sketches.estimate_delivery_percentiles(
        Staging(spark, data_dir, since=since).table(ORDERS)
    )


def approx_heavy_sellers(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Return the most frequent sellers (heavy hitters) in each item batch, with approximate counts."""
    return sketches.find_frequent_sellers(
        Staging(spark, data_dir, since=since).table(ORDER_ITEMS)
    )
