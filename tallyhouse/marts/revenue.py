"""Revenue by period, location and category. Revenue is the sum of item prices, excluding freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import count_or_zero, sum_counts
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.functions.times import truncate_to_day, truncate_to_month
from tallyhouse.marts.building_blocks import (
    aggregate_sales,
    with_category,
    with_customer,
    with_sales,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.schema import BIGINT, DATE, MONEY_TOTAL, TableSpec
from tallyhouse.scratch import checkpoint

DAILY_SALES = TableSpec(
    "daily_sales",
    {
        "purchase_date": DATE,
        "orders_cnt": BIGINT,
        "revenue": MONEY_TOTAL,
        "revenue_7d": MONEY_TOTAL,
        "revenue_to_date": MONEY_TOTAL,
    },
    ("purchase_date",),
)

_CUBE_DIMENSIONS = ("purchase_month", "customer_state", "product_category_name")


def aggregate_by_category_label(
    items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Aggregate items and revenue by English category name, falling back to the original name, then ``unknown``.

    Items are pre-aggregated by product and then by category, so both joins are one-to-one.
    """
    label = F.coalesce(
        "product_category_name_english", "product_category_name", F.lit("unknown")
    )
    return (
        aggregate_sales(items, "product_id")
        .join(
            products.select("product_id", "product_category_name"), "product_id", "left"
        )
        .groupBy("product_category_name")
        .agg(*_sales_agg_exprs())
        .join(translation, "product_category_name", "left")
        .groupBy(label.alias("category"))
        .agg(*_sales_agg_exprs())
    )


def compute_monthly_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute order count and revenue per purchase month, including orders without items."""
    return _aggregate_by_period(
        orders, items, truncate_to_month("order_purchase_ts").alias("purchase_month")
    )


def compare_monthly_revenue(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two ``compute_monthly_revenue`` snapshots. A month missing from a snapshot counts as 0 in it."""
    snapshots = previous.toDF(
        "purchase_month", "orders_then", "revenue_then"
    ).unionByName(
        current.toDF("purchase_month", "orders_now", "revenue_now"),
        allowMissingColumns=True,
    )
    return (
        snapshots.groupBy("purchase_month")
        .agg(
            *[sum_counts(name).alias(name) for name in ("orders_then", "orders_now")],
            *[total(name).alias(name) for name in ("revenue_then", "revenue_now")],
        )
        .withColumn(
            "revenue_change",
            coalesce_zero(F.col("revenue_now") - F.col("revenue_then")),
        )
    )


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily order counts and revenue with rolling seven-day and cumulative totals.

    Every date from the first purchase to the last is included; dates without orders are zero-filled.
    """
    dated_orders = orders.dropna(subset="order_purchase_ts")
    daily_totals = checkpoint(
        _aggregate_by_period(
            dated_orders,
            items,
            truncate_to_day("order_purchase_ts").alias("purchase_date"),
        )
    )
    date_range = daily_totals.agg(
        F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")
    )
    day_offsets = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("days"),
    )
    gap_filled = (
        day_offsets.select(F.date_add("first", "days").alias("purchase_date"))
        .join(daily_totals, "purchase_date", "left")
        .withColumns(
            {
                "orders_cnt": count_or_zero("orders_cnt"),
                "revenue": coalesce_zero("revenue"),
            }
        )
    )
    running_totals = with_global_row_number(
        gap_filled, ["purchase_date"], "day_no", running={"revenue_to_date": "revenue"}
    )
    lagged_totals = running_totals.select(
        (F.col("day_no") + 7).alias("day_no"),
        F.col("revenue_to_date").alias("before_week"),
    )
    return (
        running_totals.join(lagged_totals, "day_no", "left")
        .withColumn(
            "revenue_7d", F.col("revenue_to_date") - coalesce_zero("before_week")
        )
        .select(
            *[
                F.col(name).cast(data_type)
                for name, data_type in DAILY_SALES.columns.items()
            ]
        )
    )


def build_revenue_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of item counts, exact distinct order counts and revenue by month, customer state and category.

    ``grouping_level`` is a bitmask of rolled-up dimensions: 4 for month, 2 for state and 1 for category.
    Each order has one month and one state. After pre-aggregating it to one row per category plus an
    all-categories row, distinct order counts become plain counts and only the finest grain needs to be cubed.
    """
    categorised_items = with_category(
        items.select("order_id", "order_item_id", "product_id", "price"), products
    )
    per_order = categorised_items.groupingSets(
        [["order_id", "product_category_name"], ["order_id"]],
        "order_id",
        "product_category_name",
    ).agg(
        F.grouping("product_category_name").alias("all_categories"),
        F.count("*").alias("items_cnt"),
        total("price").alias("revenue"),
    )
    order_headers = orders.select(
        "order_id",
        "customer_id",
        truncate_to_month("order_purchase_ts").alias("purchase_month"),
    )
    base_aggregates = (
        lookup_join(
            per_order,
            with_customer(order_headers, customers, "customer_state"),
            "order_id",
            "inner",
            skew_of=items,
        )
        .groupBy(*_CUBE_DIMENSIONS, "all_categories")
        .agg(F.count("*").alias("orders_cnt"), *_sales_agg_exprs())
    )
    grouping_sets = [
        [*dimensions, "product_category_name", "all_categories"]
        for dimensions in (
            ["purchase_month", "customer_state"],
            ["purchase_month"],
            ["customer_state"],
            [],
        )
    ]
    grouping_level = (
        F.grouping("purchase_month") * 4
        + F.grouping("customer_state") * 2
        + F.col("all_categories")
    )
    return (
        base_aggregates.groupingSets(grouping_sets, *_CUBE_DIMENSIONS, "all_categories")
        .agg(
            grouping_level.cast("int").alias("grouping_level"),
            F.sum("orders_cnt").alias("orders_cnt"),
            *_sales_agg_exprs(),
        )
        .select(
            "grouping_level", *_CUBE_DIMENSIONS, "items_cnt", "orders_cnt", "revenue"
        )
    )


def _aggregate_by_period(
    orders: DataFrame, items: DataFrame, period: Column
) -> DataFrame:
    per_order = with_sales(orders, items)
    return per_order.groupBy(period).agg(
        F.count("*").alias("orders_cnt"), total("revenue").alias("revenue")
    )


def _sales_agg_exprs() -> list[Column]:
    return [F.sum("items_cnt").alias("items_cnt"), total("revenue").alias("revenue")]
