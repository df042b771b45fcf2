"""Helpers for reading a corpus and applying row-level filter decisions to it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join_broadcast_if_small
from tallyhouse.scratch import materialize
from tallyhouse.sources.filesystem import Folder

ROW_KEY = ["id_hash", "text_hash"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)


def coalesce_text(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return docs_df.select(F.col("doc_id").cast("long"), coalesce_text().alias("text"))


def row_key_columns() -> list[Column]:
    """Return the non-null ``ROW_KEY`` hash columns, which distinguish rows with the same id but different text."""
    return [
        F.xxhash64(F.col("doc_id").cast("long")).alias("id_hash"),
        F.xxhash64(coalesce_text()).alias("text_hash"),
    ]


def unpack_row_struct(df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct, which protects the caller's columns from name collisions, and add ``new_cols``."""
    row = F.col("row")
    original_cols = {
        name: row[name]
        for name in df.schema["row"].dataType.names
        if name in new_cols or name.lower() not in new_cols
    }
    return df.select(
        *[col.alias(name) for name, col in (original_cols | dict(new_cols)).items()]
    )


def filter_kept_rows(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions_df``, which has one row with ``ROW_KEY`` per input row.

    Among rows with the same id and text, at most one may be marked ``kept``. Text is shuffled only if
    many rows are dropped.
    """
    key_decisions_df = decisions_df.groupBy(*ROW_KEY).agg(
        F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays")
    )
    affected_keys_df = materialize(key_decisions_df.filter(~F.col("all_stay")))
    keyed_df = docs_df.select(F.struct("*").alias("row"), *row_key_columns())
    filtered_df = lookup_join_broadcast_if_small(
        keyed_df, affected_keys_df.select(*ROW_KEY), ROW_KEY, "left_anti"
    )
    duplicate_keys_df = affected_keys_df.filter("one_stays").select(*ROW_KEY)
    if not duplicate_keys_df.isEmpty():
        filtered_df = filtered_df.unionByName(
            lookup_join_broadcast_if_small(
                keyed_df, duplicate_keys_df, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return filtered_df.select("row.*")
