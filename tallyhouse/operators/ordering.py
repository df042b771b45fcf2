"""Row numbers, running totals, quantiles and top-N rows, without moving a table into a single partition.

An unpartitioned window runs in a single task. These operators range-partition the rows instead,
process each partition in its own task, and combine only one subtotal per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array
from tallyhouse.operators.joins import lookup_join
from tallyhouse.scratch import checkpoint

SortOrder = Sequence[Column | str]


def row_index_in_partition() -> Column:
    """Return the 0-based row index within a partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id() % (1 << 33)


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_col: str,
    running: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based row number as ``output_col``, sorted by ``order_by``.

    ``order_by`` must not have ties. ``running`` maps new running total columns, inclusive of the current row,
    to their non-null source columns. Without it, the result's partitions remain sorted.
    """
    running = running or {}
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_place": row_index_in_partition()}
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {output_col: F.col("_place") + 1} | {
        target: F.sum(source).over(running_window) for target, source in running.items()
    }
    subtotals = {output_col: F.count("*")} | {
        target: F.sum(source) for target, source in running.items()
    }
    offsets = _compute_partition_offsets(sorted_df, subtotals)
    return sorted_df.select(
        *df.columns,
        *[
            (offsets[target] + value).alias(target)
            for target, value in local_totals.items()
        ],
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, subtotals: Mapping[str, Column]
) -> dict[str, Column]:
    """Sum each subtotal over the preceding partitions. Collects one row per partition, regardless of input size."""
    partition_totals = sorted_df.groupBy("_range").agg(
        *[value.alias(name) for name, value in subtotals.items()]
    )
    totals_by_id = {row["_range"]: row for row in partition_totals.collect()}

    def build_offset(name: str, dtype: str) -> Column:
        ordered_totals = [
            totals_by_id[partition_id][name] if partition_id in totals_by_id else 0
            for partition_id in range(max(totals_by_id, default=0))
        ]
        return F.get(
            constant_array(accumulate(ordered_totals, initial=0), dtype), "_range"
        )

    return {
        name: build_offset(name, dtype)
        for name, dtype in partition_totals.dtypes
        if name in subtotals
    }


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return the value at ascending rank ceil(q * n) in each group of n rows, for each named probability q.

    Equal values are aggregated before sorting, and large groups are distributed across tasks.
    Neither column may be null; to group by nullable columns, wrap them in a struct.
    """
    value_counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("_cnt"))
    cumulative_counts = with_global_row_number(
        value_counts, [group_col, value_col], "_position", running={"_through": "_cnt"}
    )
    group_bounds = cumulative_counts.groupBy(group_col).agg(
        F.max("_through").alias("_end"), F.sum("_cnt").alias("_size")
    )
    rank_in_group = F.col("_through") - F.col("_end") + F.col("_size")
    quantiles = [
        F.min(
            F.when(
                rank_in_group * q.denominator >= F.col("_size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in probabilities.items()
    ]
    return (
        lookup_join(cumulative_counts, group_bounds, group_col, skew_of=df)
        .groupBy(group_col)
        .agg(*quantiles)
    )


def top_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with their rank. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        (row_index_in_partition() + 1).cast("int").alias(rank_col), *df.columns
    )


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their rank.

    Spark also applies the rank limit before the shuffle, so even a huge group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
