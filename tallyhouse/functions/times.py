"""Arithmetic on wall-clock timestamps.

Spark's ``unix_timestamp``, ``timestampdiff`` and ``date_trunc`` can convert through the session time
zone, which shifts times around daylight-saving transitions. These expressions are time zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
PERIODS = ("day", "week", "month", "quarter", "year")


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to its date."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return truncate_to_period(column, "month")


def truncate_to_period(column: str, period: str) -> Column:
    """Truncate a timestamp or date to the first day of ``period``, one of ``PERIODS``. Weeks start on Monday."""
    if period not in PERIODS:
        raise ValueError(f"a period is one of {', '.join(PERIODS)}, not {period!r}")
    return (
        truncate_to_day(column)
        if period == "day"
        else F.trunc(truncate_to_day(column), period)
    )


def to_epoch_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, treating every day as 24 hours."""
    midnight_seconds = (
        F.unix_date(truncate_to_day(column)).cast("bigint") * SECONDS_PER_DAY
    )
    return (
        midnight_seconds
        + F.hour(column) * SECONDS_PER_HOUR
        + F.minute(column) * 60
        + F.second(column)
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating each to whole seconds before subtracting."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating to whole seconds after subtracting."""
    return (F.col(end) - F.col(start)).cast("bigint")


def delivery_seconds() -> Column:
    """Return the seconds from an order's purchase to its delivery, or null if either timestamp is missing."""
    return seconds_between("order_purchase_ts", "order_delivered_customer_date")


def delay_days() -> Column:
    """Return the days from an order's estimated delivery date to its actual delivery date; negative when early."""
    return F.datediff(
        truncate_to_day("order_delivered_customer_date"),
        "order_estimated_delivery_date",
    )
