"""Embed short lists, such as a table's load dates, as literals in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build a constant array of numbers or dates from a single JSON literal that Spark parses once during planning."""
    return F.from_json(
        F.lit(json.dumps([str(value) for value in values])), "array<string>"
    ).cast(f"array<{element_type}>")
