"""Helpers for building DataFrames from other DataFrames and from run metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import get_shuffle_partitions

_RANGE_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start`` to ``end`` inclusive. Requires ``start <= end``.

    Long ranges are first split into chunks and distributed across tasks. Other rows are not shuffled.
    """
    with_bounds = df.withColumns({"_first": start, "_last": end})
    is_long = F.col("_last") - F.col("_first") >= _RANGE_CHUNK_SIZE
    chunks = (
        with_bounds.where(is_long)
        .withColumn(
            "_first", F.explode(F.sequence("_first", "_last", F.lit(_RANGE_CHUNK_SIZE)))
        )
        .withColumn("_last", F.least("_last", F.col("_first") + _RANGE_CHUNK_SIZE - 1))
        .repartition(get_shuffle_partitions(df.sparkSession), *with_bounds.columns)
    )
    range_values = F.explode(F.sequence("_first", "_last")).alias(output_col)
    return with_bounds.where(~is_long).union(chunks).select(*df.columns, range_values)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as one row per load date.

    Converting through Arrow produces a local relation of known size that needs no Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
