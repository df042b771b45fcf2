"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for each element, and may inline one there from an
    earlier projection. For an array of a text's words, that makes the cost quadratic.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum an array's elements as ``data_type``. Returns 0 for an empty array."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)
