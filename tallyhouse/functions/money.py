"""Exact sums and ratios. Monetary amounts are always decimals and are never converted to floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import MONEY_TOTAL


def coalesce_zero(amount: Column | str) -> Column:
    """Cast an amount to the wider ``MONEY_TOTAL`` type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum a group's amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide exactly by a count and round half away from zero to two decimal places. Returns null if the count is 0.

    The remainder is subtracted first to avoid the double rounding of a decimal division followed by ``round``.
    """
    cents = (dividend.cast("decimal(32,2)") * 100).cast("decimal(34,0)")
    count = F.nullif(divisor, F.lit(0)).cast("decimal(30,0)")
    adjusted_numerator = cents * 2 + F.when(cents < 0, -count).otherwise(count)
    return (
        (adjusted_numerator - adjusted_numerator % (count * 2)) / (count * 200)
    ).cast(MONEY_TOTAL)


def checked_downcast(column: str, data_type: str, key: str) -> Column:
    """Cast a column to a narrower type. On overflow, fail the job with an error that includes the row's ``key``."""
    value = F.col(column).try_cast(data_type)
    error_message = F.format_string(
        f"{column} of %s does not fit {data_type}: %s",
        key,
        F.col(column).cast("string"),
    )
    return F.when(
        F.col(column).isNotNull() & value.isNull(), F.raise_error(error_message)
    ).otherwise(value)
