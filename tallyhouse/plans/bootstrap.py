"""Create a warehouse's layers and tables and register them in the Spark SQL catalog."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schema
from tallyhouse.history.products import DIM_PRODUCT_STABLE
from tallyhouse.history.versioned import PRODUCT_HISTORY, SELLER_HISTORY
from tallyhouse.operators.frames import create_local_dataframe, union_all
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("raw", "stg", "core")

# Staging tables, keyed by SQL table name.
STAGED_TABLES = {
    "orders": schema.ORDERS,
    "order_items": schema.ORDER_ITEMS,
    "order_payments": schema.PAYMENTS,
    "customers": schema.CUSTOMERS,
    "products": schema.PRODUCTS,
    "sellers": schema.SELLERS,
    "order_reviews": schema.REVIEWS,
    "product_category_name_translation": schema.CATEGORY_TRANSLATION,
}
CORE_TABLES = (
    schema.DIM_PRODUCT,
    schema.DIM_CUSTOMERS,
    schema.DIM_PRODUCTS,
    schema.FACT_ORDERS,
)
# These tables are created on first load and registered only once they exist.
ON_DEMAND_TABLES = (
    schema.DIM_SELLER,
    schema.DIM_LOCATION,
    schema.FACT_ORDER_ITEMS,
    DIM_PRODUCT_STABLE,
    PRODUCT_HISTORY.spec,
    SELLER_HISTORY.spec,
)


def bootstrap_warehouse(warehouse: Warehouse, prefix: str = "") -> None:
    """Create the databases ``<prefix>raw``, ``<prefix>stg`` and ``<prefix>core`` and their tables, if missing.

    Existing tables keep their data. Rerunning after a load makes new batches visible to SQL
    and registers any published marts in ``<prefix>marts``.
    """
    spark = warehouse.spark
    marts = warehouse.published()
    for layer in (*LAYERS, "marts") if marts else LAYERS:
        _create_database(f"`{prefix}{layer}`", warehouse.root / layer)
    for name, feed in STAGED_TABLES.items():
        _register_table(spark, f"`{prefix}stg`.{name}", warehouse.staged_table(feed))
    for spec in (*CORE_TABLES, *filter(warehouse.has_core_table, ON_DEMAND_TABLES)):
        _register_table(
            spark, f"`{prefix}core`.{spec.name}", warehouse.core_table(spec)
        )
    for table in marts:
        _register_table(spark, f"`{prefix}marts`.{table.spec.name}", table)


def describe_tables(
    spark: SparkSession, prefix: str = "", layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Return one row per column of each catalog table, with its ordinal position, data type and the table's row count."""
    tables = {
        (layer, row.tableName): spark.table(f"`{prefix}{layer}`.{row.tableName}")
        for layer in layers
        for row in spark.sql(f"SHOW TABLES IN `{prefix}{layer}`").collect()
        if not row.isTemporary
    }
    columns = create_local_dataframe(
        spark,
        [
            (*table_key, position, *column)
            for table_key, table in tables.items()
            for position, column in enumerate(table.dtypes, 1)
        ],
        "layer string, table_name string, ordinal_position int, column_name string, data_type string",
    )
    row_counts = union_all(
        table.select(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_cnt"),
        )
        for (layer, name), table in tables.items()
    )
    return columns.join(row_counts, ["layer", "table_name"])


def _create_database(name: str, folder: Folder) -> None:
    """Create the database if missing. Raise if it exists at another location, to avoid using another warehouse's tables."""
    location = folder.absolute_path()
    folder.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )
    actual_location = unquote(folder.spark.catalog.getDatabase(name).locationUri)
    if Folder(folder.spark, actual_location).absolute_path() != location:
        raise ValueError(
            f"the database {name} already lies at {actual_location}; choose a prefix for this warehouse"
        )


def _register_table(spark: SparkSession, name: str, table: StoredTable) -> None:
    """Register a table as partitioned if its schema includes the partition column, otherwise with recursive file lookup."""
    partition_col = table.partitioning.column
    is_partitioned = partition_col in table.spec.columns
    layout_clause = (
        f"PARTITIONED BY ({partition_col})"
        if is_partitioned
        else "OPTIONS (recursiveFileLookup 'true')"
    )
    location = _quote_sql_string(table.folder.absolute_path())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.spec.ddl}) USING parquet {layout_clause} LOCATION {location}"
    )
    spark.sql(
        f"REPAIR TABLE {name} ADD PARTITIONS"
        if is_partitioned
        else f"REFRESH TABLE {name}"
    )
    if spark.table(name).columns != list(table.spec.columns):
        log.warning(
            "%s is registered with other columns than it has now; drop it and set up again",
            name,
        )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
