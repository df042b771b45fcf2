"""Change history queries over a folder of staged tables. If ``since`` is given, earlier batches are not read."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.defaults import RESTATEMENT_DATE
from tallyhouse.history import orders, products, versioned
from tallyhouse.history.fact_merge import merge_order_fact
from tallyhouse.marts.revenue import compute_monthly_revenue, compare_monthly_revenue
from tallyhouse.operators.snapshots import build_change_feed
from tallyhouse.schema import ORDER_ITEMS, ORDERS, PRODUCTS
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def order_change_feed(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Build a change feed of inserts, updates and deletes from the order snapshots."""
    staging = Staging(spark, data_dir, since=since)
    return build_change_feed(
        staging.table(ORDERS), staging.batch_dates(ORDERS), ORDERS.key
    )


def item_change_feed(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Build a change feed of item inserts, updates and deletes, showing the corrections behind restated revenue."""
    staging = Staging(spark, data_dir, since=since)
    return build_change_feed(
        staging.table(ORDER_ITEMS), staging.batch_dates(ORDER_ITEMS), ORDER_ITEMS.key
    )


def order_status_transitions(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Count order status transitions between consecutive batches."""
    staging = Staging(spark, data_dir, since=since)
    return orders.compute_status_transitions(
        staging.table(ORDERS), staging.batch_dates(ORDERS)
    )


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving orders, first loaded after snapshots that should have included them."""
    staging = Staging(spark, data_dir)
    return orders.find_late_arrivals(staging.table(ORDERS), staging.batch_dates(ORDERS))


def revenue_restatement(
    spark: SparkSession, data_dir: str, known_on: date = RESTATEMENT_DATE
) -> DataFrame:
    """Compare monthly revenue as of a given date with monthly revenue from the latest batch."""
    staging = Staging(spark, data_dir)
    previous, current = (
        compute_monthly_revenue(*view.orders_with(ORDER_ITEMS))
        for view in (staging.as_of(known_on), staging)
    )
    return compare_monthly_revenue(previous, current)


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension of every product ever loaded, with stable surrogate keys."""
    return products.merge_product_batches(
        Staging(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity dates (SCD Type 2)."""
    return versioned.PRODUCT_HISTORY.rebuild(
        Staging(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def dim_seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's address history with validity dates (SCD Type 2)."""
    return versioned.SELLER_HISTORY.rebuild(
        Staging(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def item_category_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current item with its category as of the purchase date and its current category."""
    staging = Staging(spark, data_dir)
    return products.get_categories_at_purchase(
        *staging.orders_with(ORDER_ITEMS),
        staging.table(PRODUCTS),
        staging.batch_dates(PRODUCTS),
    )
