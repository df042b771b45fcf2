"""Approximate aggregations using bounded-size sketches, built per task and merged without the source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    SECONDS_PER_HOUR,
    delivery_seconds,
    truncate_to_month,
)
from tallyhouse.marts.building_blocks import get_buyer_orders, with_category
from tallyhouse.operators.frequent import find_frequent_values
from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import BIGINT, DATE, STRING, TableSpec

BUYER_SKETCHES = TableSpec(
    "buyer_sketches",
    {
        "product_category_name": STRING,
        "purchase_month": DATE,
        "items_cnt": BIGINT,
        "buyers": "binary",
    },
    ("product_category_name", "purchase_month"),
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# Limits quantile rank error to 0.1% of a group's rows. Each task shuffles a sketch of about this size.
_QUANTILE_ACCURACY = 1000
_PERCENTILES = (50, 90, 99)


def buyer_sketches(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the exact item count and an HLL sketch of distinct buyers per category and purchase month."""
    buyer_orders = get_buyer_orders(
        orders.dropna(subset="order_purchase_ts"), customers
    ).select(
        "order_id",
        truncate_to_month("order_purchase_ts").alias("purchase_month"),
        # Hash the ID first because the sketch ignores empty strings.
        F.xxhash64("customer_unique_id").alias("buyer"),
    )
    categorised_items = with_category(
        items.select("order_id", "order_item_id", "product_id"), products
    )
    return (
        lookup_join(categorised_items, buyer_orders, "order_id", "inner", skew_of=items)
        .groupBy(*BUYER_SKETCHES.key)
        .agg(
            F.count("*").alias("items_cnt"),
            F.hll_sketch_agg("buyer", _REGISTER_BITS).alias("buyers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and month, plus a per-category rollup with a null month."""
    return sketches.groupingSets(
        [BUYER_SKETCHES.key, ["product_category_name"]], *BUYER_SKETCHES.key
    ).agg(
        F.sum("items_cnt").alias("items_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )


def estimate_delivery_percentiles(order_batches: DataFrame) -> DataFrame:
    """Estimate percentiles of delivery hours per batch and purchase month."""
    percentiles = F.percentile_approx(
        "hours", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        order_batches.withColumn("hours", delivery_seconds() / SECONDS_PER_HOUR)
        .dropna(subset="hours")
        .groupBy(
            "ingest_date",
            truncate_to_month("order_purchase_ts").alias("purchase_month"),
        )
        .agg(
            F.count("*").alias("orders_cnt"),
            *[
                percentiles[i].alias(f"p{percent}_hours")
                for i, percent in enumerate(_PERCENTILES)
            ],
        )
    )


def find_frequent_sellers(
    item_batches: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every seller with at least ``min_share`` of a batch's items, and none with less than half of that.

    The frequent-items sketch has an error below ``min_share / 20``, and the filter threshold is halfway
    between the two bounds.
    """
    seller_items = item_batches.dropna(subset="seller_id").select(
        "ingest_date", "seller_id"
    )
    return (
        find_frequent_values(
            seller_items,
            "seller_id",
            round(2 / min_share),
            round(100 / min_share),
            by=["ingest_date"],
        )
        .select("ingest_date", F.inline("frequent"), "rows_cnt")
        .toDF("ingest_date", "seller_id", "approx_items", "batch_items")
        .filter(F.col("approx_items") >= F.col("batch_items") * min_share * 0.75)
    )
