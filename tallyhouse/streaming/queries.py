"""Streaming job entry points. Each processes all available input in ``data_dir`` and returns its output table.

A job stores its tables and checkpoint in ``state_dir``. Rerun it with the same directory to resume after an
interruption or pick up new files. Without ``state_dir`` it starts over in the shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import ORDER_ITEMS, ORDERS, Feed
from tallyhouse.scratch import resolve_output_folder
from tallyhouse.sources.deliveries import RECORDS_DDL, RECORDS_TABLE, Deliveries
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.staging import Staging
from tallyhouse.streaming.increments import read_table_stream
from tallyhouse.streaming.item_ingest import ingest_items
from tallyhouse.streaming.orders import count_daily_orders, track_current_orders
from tallyhouse.streaming.orphans import track_orphan_items


def stream_item_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered item records and return the typed rows, excluding quarantined records."""
    records_df = read_table_stream(Folder(spark, data_dir) / RECORDS_TABLE, RECORDS_DDL)
    files_df = Deliveries.from_tables(spark, data_dir).files
    return ingest_items(
        records_df, files_df, resolve_output_folder(spark, state_dir, "item-ingest")
    ).items.read()


def stream_current_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the latest state of every order seen in any snapshot."""
    orders_df = _read_staged_stream(spark, data_dir, ORDERS)
    return track_current_orders(
        orders_df, resolve_output_folder(spark, state_dir, "current-orders")
    ).read()


def stream_daily_new_orders(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return the order count per purchase date, deduplicated across snapshots."""
    orders_df = _read_staged_stream(spark, data_dir, ORDERS)
    return count_daily_orders(
        orders_df, resolve_output_folder(spark, state_dir, "daily-orders")
    ).read()


def stream_orphan_items(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Return items whose order header is missing or arrives only in a later batch."""
    items_df = _read_staged_stream(spark, data_dir, ORDER_ITEMS)
    orders_df = _read_staged_stream(spark, data_dir, ORDERS)
    return track_orphan_items(
        items_df, orders_df, resolve_output_folder(spark, state_dir, "orphan-items")
    ).read()


def _read_staged_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_table_stream(Staging(spark, data_dir).location(feed), feed.staged.ddl)
