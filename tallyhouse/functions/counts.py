"""Count expressions that return 0 instead of null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_or_zero(name: str) -> Column:
    """Replace nulls in a count column, such as those from an outer join, with 0. Keeps the column name."""
    return F.coalesce(name, F.lit(0)).alias(name)


def sum_counts(counts: Column | str) -> Column:
    """Sum a group's counts, returning 0 if there are none."""
    return F.coalesce(F.sum(counts), F.lit(0))
