"""Landing queries and delivery reports over a folder containing ``feed_files`` and ``feed_records``.

Queries that write data use a new warehouse in the session's shared folder.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import LOAD_DATE
from tallyhouse.ingest import landing, reports
from tallyhouse.schema import FEEDS, GEOLOCATION, Feed
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.raw import RawLayer
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def raw_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries and return the resulting RAW records."""
    raw = _land_raw_feeds(spark, data_dir, *FEEDS)
    return raw.records(*raw.batches())


def raw_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the nine feeds arrived for each load date. Missing feeds are also logged as warnings."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    landing.list_delivered_files(deliveries, deliveries.load_dates(), FEEDS)
    return reports.check_deliveries(deliveries)


def raw_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all deliveries and list the batches in the RAW folders."""
    return landing.inventory(_land_raw_feeds(spark, data_dir, *FEEDS))


def raw_batch_scan(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Land the geolocation feed, which has no staging table, and read one of its batches."""
    return landing.scan_batch(
        _land_raw_feeds(spark, data_dir, GEOLOCATION), GEOLOCATION, load_date
    )


def feed_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file would be rejected, and why."""
    return reports.validate_files(Deliveries.from_tables(spark, data_dir))


def feed_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within each delivered file."""
    return reports.find_duplicate_keys(Deliveries.from_tables(spark, data_dir))


def feed_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and invalid values in each column of each delivered file."""
    return reports.check_columns(Deliveries.from_tables(spark, data_dir))


def feed_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records with their error types and return the quarantine table."""
    return reports.quarantine(
        Deliveries.from_tables(spark, data_dir), Warehouse.scratch(spark)
    ).read()


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each valid file would add, remove and change in the staged batch for its date."""
    return reports.diff_redeliveries(
        Deliveries.from_tables(spark, data_dir), Staging(spark, data_dir)
    )


def _land_raw_feeds(spark: SparkSession, data_dir: str, *feeds: Feed) -> RawLayer:
    deliveries = Deliveries.from_tables(spark, data_dir)
    raw = Warehouse.scratch(spark).raw
    landing.land_deliveries(deliveries, raw, deliveries.load_dates(), feeds)
    return raw
