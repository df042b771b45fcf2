"""Track orders across snapshots. ``load_dates`` always lists the order batch dates in ascending order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.operators.snapshots import with_adjacent_batches
from tallyhouse.schema import DATE, ORDERS


def compute_status_transitions(
    orders: DataFrame, load_dates: Sequence[date]
) -> DataFrame:
    """Count status transitions, including unchanged statuses, for orders present in two consecutive batches."""
    from_status_window = Window.partitionBy("ingest_date", "from_status")
    return (
        with_adjacent_batches(
            orders.select("order_id", "ingest_date", "order_status"),
            load_dates,
            ORDERS.key,
        )
        .filter(F.col("previous").isNotNull())
        .groupBy(
            "ingest_date",
            F.col("previous.order_status").alias("from_status"),
            "order_status",
        )
        .agg(F.count("*").alias("orders_cnt"))
        .withColumn(
            "share", F.col("orders_cnt") / F.sum("orders_cnt").over(from_status_window)
        )
        .withColumnRenamed("order_status", "to_status")
    )


def find_late_arrivals(orders: DataFrame, load_dates: Sequence[date]) -> DataFrame:
    """Find orders that missed batches loaded after their purchase date, based on each order's earliest record."""
    first_seen = orders.groupBy("order_id").agg(
        F.min_by(truncate_to_day("order_purchase_ts"), "ingest_date").alias(
            "order_purchase_date"
        ),
        F.min("ingest_date").alias("first_ingest_date"),
    )
    purchase_date = F.col("order_purchase_date")
    arrival_date = F.col("first_ingest_date")
    missed_dates = F.filter(
        constant_array(load_dates, DATE),
        lambda day: (day > purchase_date) & (day < arrival_date),
    )
    return first_seen.select(
        "*",
        F.array_size(missed_dates).alias("missed_batches"),
        F.datediff(arrival_date, F.get(missed_dates, 0)).alias("days_late"),
    ).filter(F.col("missed_batches") > 0)
