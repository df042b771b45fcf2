"""Data quality checks and previews for a directory of staging tables. Passing ``since`` skips earlier batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import LOAD_DATE
from tallyhouse.quality import consistency, values, volumes
from tallyhouse.schema import ORDER_ITEMS, ORDERS, PAYMENTS, PRODUCTS
from tallyhouse.sources.staging import Staging


def rows_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count per table and batch, with the change from the previous batch."""
    return volumes.compute_batch_growth(Staging(spark, data_dir))


def table_row_counts(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the row counts of all eight tables for one load date."""
    return volumes.summarize_load(Staging(spark, data_dir), load_date)


def batch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's load dates and its lag behind the most recent load."""
    return volumes.compute_freshness(Staging(spark, data_dir))


def staging_null_profile(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Return the null count and null rate per column and batch, with the rate change between batches."""
    return volumes.compute_null_rates(Staging(spark, data_dir, since=since))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders whose payments do not equal their prices plus freight."""
    return consistency.find_payment_mismatches(
        *Staging(spark, data_dir).orders_with(ORDER_ITEMS, PAYMENTS)
    )


def order_timeline_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with out-of-sequence timestamps, which would distort delivery times."""
    return consistency.find_timeline_violations(Staging(spark, data_dir).newest(ORDERS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inconsistently spelled statuses, payment types, locations and categories."""
    return values.find_spelling_variants(Staging(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Return items in the latest batch priced far from their product's median, which would distort revenue."""
    return values.find_price_outliers(
        Staging(spark, data_dir).newest(ORDER_ITEMS), factor
    )


def newest_products_preview(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the latest products batch, which is the source for a product dimension rebuild."""
    return (
        Staging(spark, data_dir)
        .newest(PRODUCTS)
        .withColumn("max_ingest_date", F.col("ingest_date"))
        .limit(count)
    )
