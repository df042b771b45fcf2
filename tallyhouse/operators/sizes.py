"""DataFrame size and partition skew checks for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

_MIN_ROWS_TO_REBALANCE = 200_000
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size that ``explain("cost")`` shows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def measure_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the total bytes in variable-length columns."""
    variable_length_cols = [
        df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    row_count, *column_sizes = df.agg(
        F.count("*"),
        *[F.sum(F.octet_length(column)) for column in variable_length_cols],
    ).first()
    return row_count, sum(size or 0 for size in column_sizes)


def rebalance_if_skewed(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work, only if a partition has over twice the average rows per core.

    Duplicates compress very well, so a normal-sized input split can hold any number of rows.
    Counting reads only the columns used by the scan's filters.
    """
    if fits_broadcast(df):
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    if not total_rows or max_rows <= max(
        2 * total_rows / num_cores, _MIN_ROWS_TO_REBALANCE
    ):
        return df
    return df.repartition(max(num_cores, get_shuffle_partitions(df.sparkSession)))
