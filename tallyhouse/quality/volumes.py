"""Row count, null rate and freshness metrics for the staging tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import schema
from tallyhouse.functions.counts import count_or_zero
from tallyhouse.operators.frames import create_local_dataframe, union_all
from tallyhouse.schema import STAGED_FEEDS, Feed
from tallyhouse.scratch import checkpoint
from tallyhouse.sources.staging import Staging

# Table labels used in the daily load summary.
SUMMARY_LABELS = {
    schema.ORDERS: "orders",
    schema.ORDER_ITEMS: "order_items",
    schema.CUSTOMERS: "customers",
    schema.PAYMENTS: "order_payments",
    schema.PRODUCTS: "products",
    schema.SELLERS: "sellers",
    schema.REVIEWS: "reviews",
    schema.CATEGORY_TRANSLATION: "product_category_name_translation",
}


def count_batch_rows(staging: Staging) -> DataFrame:
    """Return ``table_name``, ``ingest_date`` and ``rows_cnt`` for every batch, reading only ``ingest_date``."""
    ingest_dates = union_all(
        staging.table(feed).select(
            F.lit(feed.staged_as).alias("table_name"), "ingest_date"
        )
        for feed in STAGED_FEEDS
    )
    return ingest_dates.groupBy("table_name", "ingest_date").agg(
        F.count("*").alias("rows_cnt")
    )


def collect_batch_row_counts(
    staging: Staging, load_dates: Collection[date]
) -> Counter[tuple[Feed, date]]:
    """Collect batch row counts for a run report, from the earliest to the latest of ``load_dates``."""
    if not load_dates:
        return Counter()
    feed_by_table = {feed.staged_as: feed for feed in STAGED_FEEDS}
    row_counts = count_batch_rows(staging.between(min(load_dates), max(load_dates)))
    return Counter(
        {
            (feed_by_table[row.table_name], row.ingest_date): row.rows_cnt
            for row in row_counts.collect()
        }
    )


def compute_batch_growth(staging: Staging) -> DataFrame:
    """Return batch row counts and the change from the table's previous batch, to detect partial or duplicate loads."""
    previous_count = F.lag("rows_cnt").over(
        Window.partitionBy("table_name").orderBy("ingest_date")
    )
    row_counts = count_batch_rows(staging)
    return row_counts.withColumn(
        "rows_change", F.col("rows_cnt") - previous_count
    ).orderBy("table_name", "ingest_date")


def compute_null_rates(staging: Staging) -> DataFrame:
    """Return the null count, null rate and rate change from the previous batch, per table, batch and column.

    An export that stops populating a column still loads successfully, but shows up here as a null rate spike.
    """

    def count_nulls(feed: Feed) -> DataFrame:
        null_counts = F.array(*[F.count_if(F.isnull(name)) for name in feed.columns])
        by_column = F.explode(
            F.map_from_arrays(F.lit(list(feed.columns)), "nulls")
        ).alias("column_name", "null_cnt")
        return (
            staging.table(feed)
            .groupBy("ingest_date")
            .agg(F.count("*").alias("rows_cnt"), null_counts.alias("nulls"))
            .select(
                F.lit(feed.staged_as).alias("table_name"),
                "ingest_date",
                by_column,
                "rows_cnt",
            )
        )

    previous_rate = F.lag("null_share").over(
        Window.partitionBy("table_name", "column_name").orderBy("ingest_date")
    )
    return (
        union_all(map(count_nulls, STAGED_FEEDS))
        .withColumn("null_share", F.col("null_cnt") / F.col("rows_cnt"))
        .withColumn("share_change", F.col("null_share") - previous_rate)
    )


def summarize_load(staging: Staging, load_date: date) -> DataFrame:
    """Return each table's row count for one load date, or 0 if the batch is missing."""
    labels = [(feed.staged_as, label) for feed, label in SUMMARY_LABELS.items()]
    return (
        create_local_dataframe(staging.spark, labels, "table_name string, tbl string")
        .join(
            count_batch_rows(staging.between(load_date, load_date)),
            "table_name",
            "left",
        )
        .select("tbl", count_or_zero("rows_cnt"))
    )


def compute_freshness(staging: Staging) -> DataFrame:
    """Return each table's load dates and its lag in days behind the latest load date of any table."""
    tables = create_local_dataframe(
        staging.spark, [(feed.staged_as,) for feed in STAGED_FEEDS], "table_name string"
    )
    batches = checkpoint(count_batch_rows(staging))
    latest_ingest_date = batches.agg(F.max("ingest_date")).scalar()
    return (
        tables.join(batches, "table_name", "left")
        .groupBy("table_name")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list("ingest_date")).cast("array<string>"), ","
            ).alias("ingest_dates"),
            F.count("ingest_date").alias("batches_cnt"),
            F.max("ingest_date").alias("max_ingest_date"),
        )
        .withColumn("days_behind", F.datediff(latest_ingest_date, "max_ingest_date"))
    )
