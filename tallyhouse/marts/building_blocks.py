"""Order-level aggregations and dimension joins shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.counts import count_or_zero
from tallyhouse.functions.money import coalesce_zero, total
from tallyhouse.operators.joins import lookup_join


def aggregate_sales(items: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``items_cnt`` and ``revenue`` (sum of prices, excluding freight) for each group."""
    return items.groupBy(*group_columns).agg(
        F.count("*").alias("items_cnt"), total("price").alias("revenue")
    )


def with_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``items_cnt`` and ``revenue`` to each order, defaulting to 0 for orders without items."""
    return orders.join(
        aggregate_sales(items, "order_id"), "order_id", "left"
    ).withColumns(
        {"items_cnt": count_or_zero("items_cnt"), "revenue": coalesce_zero("revenue")}
    )


def with_customer(orders: DataFrame, customers: DataFrame, *columns: str) -> DataFrame:
    """Add the given customer columns to each order. They are null if no customer matches."""
    return lookup_join(orders, customers.select("customer_id", *columns), "customer_id")


def get_buyer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The orders whose buyer is known: ``customer_unique_id``, which stays the same across a person's orders."""
    order_headers = orders.select(
        "order_id", "customer_id", "order_purchase_ts", "ingest_date"
    )
    return with_customer(order_headers, customers, "customer_unique_id").dropna(
        subset="customer_unique_id"
    )


def with_category(
    df: DataFrame, products: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """The rows with the ``product_category_name`` of their product, which is null if it is unlisted."""
    return lookup_join(
        df,
        products.select("product_id", "product_category_name"),
        "product_id",
        skew_of=skew_of,
    )
