"""Approximate top-k values of a column, using fixed-size sketches instead of shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_MERGE_TASKS = 256


def find_frequent_values(
    df: DataFrame, column: str, k: int, max_tracked: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact ``rows_cnt`` and up to ``k`` ``frequent`` values with estimated counts, per ``by`` group.

    Empty input returns no groups. The estimation error is at most 3 / ``max_tracked`` of the group's row count.
    Sketches are merged in two stages because a large scan can produce a million, too many for one task.
    """
    return (
        df.withColumn("_merger", F.spark_partition_id() % _NUM_MERGE_TASKS)
        .groupBy(*by, "_merger")
        .agg(
            F.count("*").alias("rows_cnt"),
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch"),
        )
        # Group by a constant: without a grouping key, Spark fails when combining the sketches of an empty partition.
        .groupBy(*by, F.lit(True))
        .agg(
            F.sum("rows_cnt").alias("rows_cnt"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        )
        .selectExpr(*by, "rows_cnt", f"approx_top_k_estimate(sketch, {k}) AS frequent")
    )
