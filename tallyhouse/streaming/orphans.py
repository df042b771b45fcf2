"""Match a stream of items to a stream of order headers, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.schema import DATE, INT, MONEY, ORDER_ITEMS, ORDERS, STRING, TableSpec
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import BY_LOAD_DATE, StoredTable
from tallyhouse.streaming.increments import delivered_ms, process_available_batches

SEEN_HEADERS = TableSpec(
    "seen_headers", {"order_id": STRING, "ingest_date": DATE}, ORDERS.staged.key
)
UNMATCHED_ITEMS = TableSpec(
    "unmatched_items",
    {
        "order_id": STRING,
        "order_item_id": INT,
        "ingest_date": DATE,
        "price": MONEY,
        "resolved_ingest_date": DATE,
    },
    ORDER_ITEMS.staged.key,
)


def track_orphan_items(
    items_df: DataFrame, orders_df: DataFrame, state_dir: Folder
) -> StoredTable:
    """Track items with no order header for their load date, along with the first later load date that has one.

    A stream-stream outer join would need a watermark and could not retract an orphan, so both sides
    are stored as tables in ``state_dir``. Each micro-batch reads only headers from its earliest load
    date onward. A redelivered item replaces its stored row.
    """
    headers = StoredTable(
        state_dir / SEEN_HEADERS.name, SEEN_HEADERS, BY_LOAD_DATE
    ).create()
    unmatched = StoredTable(state_dir / UNMATCHED_ITEMS.name, UNMATCHED_ITEMS).create()
    is_header = F.col("order_item_id").isNull()

    def reconcile_batch(batch_df: DataFrame, _: int) -> None:
        # Headers are only checked for existence, so duplicates from a replayed micro-batch are harmless.
        headers.append(batch_df.filter(is_header))
        min_ingest_date = batch_df.agg(F.min("ingest_date")).first()[0]
        headers_df = headers.read().filter(
            F.col("ingest_date") >= F.lit(min_ingest_date)
        )
        new_items_df = batch_df.filter(~is_header)
        unmatched.merge(
            lambda df: _resolve_unmatched_items(
                df.unionByName(new_items_df, allowMissingColumns=True), headers_df
            )
        )

    events_df = items_df.select(
        *UNMATCHED_ITEMS.key, "price", delivered_ms()
    ).unionByName(orders_df.select(*SEEN_HEADERS.columns), allowMissingColumns=True)
    process_available_batches(events_df, state_dir / "progress", reconcile_batch)
    return unmatched


def _resolve_unmatched_items(items_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    latest_price = F.max_by("price", F.coalesce("delivered_ms", F.lit(-1))).alias(
        "price"
    )
    orphans_df = (
        lookup_join(items_df, headers_df, SEEN_HEADERS.key, "left_anti")
        .groupBy(*UNMATCHED_ITEMS.key)
        .agg(latest_price, F.min("resolved_ingest_date").alias("resolved_ingest_date"))
    )
    later_headers_df = (
        orphans_df.select(*SEEN_HEADERS.key)
        .distinct()
        .join(headers_df.withColumnRenamed("ingest_date", "header_date"), "order_id")
        .filter(F.col("header_date") > F.col("ingest_date"))
        .groupBy(*SEEN_HEADERS.key)
        .agg(F.min("header_date").alias("header_date"))
    )
    resolved_df = lookup_join(
        orphans_df, later_headers_df, SEEN_HEADERS.key, skew_of=items_df
    )
    return resolved_df.withColumn(
        "resolved_ingest_date", F.least("resolved_ingest_date", "header_date")
    )
