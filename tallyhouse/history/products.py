"""Product catalogue history: a dimension with stable surrogate keys, and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.constants import constant_array
from tallyhouse.functions.times import truncate_to_day
from tallyhouse.history.corrections import apply_corrections, write_batch_versions
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import with_global_row_number
from tallyhouse.schema import BIGINT, BOOLEAN, DATE, PRODUCTS, TableSpec
from tallyhouse.scratch import materialize
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.warehouse import Warehouse

DIM_PRODUCT_STABLE = TableSpec(
    "dim_product_stable",
    {
        "product_sk": BIGINT,
        **PRODUCTS.columns,
        "first_ingest_date": DATE,
        "src_ingest_date": DATE,
        "is_active": BOOLEAN,
    },
    PRODUCTS.key,
)


def assign_surrogate_keys(dimension: DataFrame, batches: DataFrame) -> DataFrame:
    """Assign surrogate keys to new products in first-seen order, starting after the dimension's maximum key."""
    first_seen = batches.groupBy("product_id").agg(
        F.min("ingest_date").alias("first_ingest_date")
    )
    new_products = first_seen.join(dimension, "product_id", "left_anti")
    max_key = dimension.agg(F.max("product_sk")).first()[0] or 0
    numbered = with_global_row_number(
        new_products, ["first_ingest_date", "product_id"], "product_sk"
    )
    return numbered.withColumn("product_sk", F.col("product_sk") + max_key)


def upserted(
    dimension: DataFrame, batch: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Upsert one batch into the stable-key dimension and return the result.

    Existing products keep their key and are updated from the batch; those missing from it are marked
    inactive. New products are assigned surrogate keys here, unless ``keys`` provides preallocated ones.
    """
    attributes = F.struct(*PRODUCTS.attributes, "src_ingest_date")
    target = dimension.unionByName(
        assign_surrogate_keys(dimension, batch) if keys is None else keys,
        allowMissingColumns=True,
    )
    updates = batch.withColumnRenamed("ingest_date", "src_ingest_date").select(
        "product_id", attributes.alias("delivered")
    )
    return (
        target.join(updates, "product_id", "left")
        .withColumns(
            {
                "is_active": F.col("delivered").isNotNull(),
                "state": F.coalesce("delivered", attributes),
            }
        )
        .select("product_sk", "product_id", "first_ingest_date", "is_active", "state.*")
    )


def restated(
    dimension: DataFrame, batches: DataFrame, newest: date | None
) -> DataFrame:
    """Recompute the dimension from all ``batches``, preserving the surrogate keys in ``dimension``.

    A product that is no longer in any batch is kept as inactive, because facts may still reference its key.
    """
    state_columns = ["first_ingest_date", "src_ingest_date", *PRODUCTS.attributes]
    latest_records = batches.groupBy("product_id").agg(
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("src_ingest_date"),
        F.max_by(F.struct(*PRODUCTS.attributes), "ingest_date").alias("last"),
    )
    staged = latest_records.select("*", "last.*").select(
        "product_id", F.struct(*state_columns).alias("staged")
    )
    is_active = F.coalesce(
        F.col("staged.src_ingest_date") == F.lit(newest).cast(DATE), F.lit(False)
    )
    return (
        dimension.unionByName(
            assign_surrogate_keys(dimension, batches), allowMissingColumns=True
        )
        .join(staged, "product_id", "left")
        .withColumns(
            {
                "is_active": is_active,
                "state": F.coalesce("staged", F.struct(*state_columns)),
            }
        )
        .select("product_sk", "product_id", "is_active", "state.*")
    )


def merge_product_batches(staging: Staging, warehouse: Warehouse) -> StoredTable:
    """Merge the batches after the high watermark into the stable-key dimension, one at a time.

    Keys for the whole backlog are preallocated in one sort and are deterministic across restarts. If a
    previously merged batch has been corrected, the dimension is recomputed from all batches.
    """
    table = warehouse.core_table(DIM_PRODUCT_STABLE)
    table.recover()
    high_watermark = table.read().agg(F.max("src_ingest_date")).first()[0]
    if apply_corrections(
        table, staging, PRODUCTS, high_watermark, partial(_restate, table, staging)
    ):
        return table
    if backlog := [
        day
        for day in staging.batch_dates(PRODUCTS)
        if high_watermark is None or day > high_watermark
    ]:
        pending_batches = staging.table(PRODUCTS).filter(
            F.col("ingest_date") >= backlog[0]
        )
        preallocated_keys = materialize(
            assign_surrogate_keys(table.read(), pending_batches)
        )
        for day in backlog:
            keys = preallocated_keys.filter(F.col("first_ingest_date") == day)
            table.merge(
                partial(upserted, batch=staging.batch(PRODUCTS, day), keys=keys)
            )
    return table


def restate_product_dimension(staging: Staging, warehouse: Warehouse) -> StoredTable:
    """Recompute the stable-key dimension from all staged batches in one pass, for an initial load or large backfill."""
    table = warehouse.core_table(DIM_PRODUCT_STABLE)
    versions = staging.batch_versions(PRODUCTS)
    _restate(table, staging)
    write_batch_versions(table, versions)
    return table


def _restate(table: StoredTable, staging: Staging) -> None:
    table.merge(
        partial(
            restated,
            batches=staging.table(PRODUCTS),
            newest=staging.newest_date(PRODUCTS),
        )
    )


def get_categories_at_purchase(
    orders: DataFrame,
    items: DataFrame,
    product_batches: DataFrame,
    load_dates: Sequence[date],
) -> DataFrame:
    """Return each item with its category as of the purchase date (else the earliest known) and its current category.

    ``product_batches`` must contain every batch, with their ``load_dates`` in ascending order. Each product
    row is exploded over the batches for which it was the effective version, which turns the point-in-time
    lookup into an equi-join with one match per item.
    """

    def get_batch_number(date_column: str) -> Column:
        dates_as_of = F.filter(
            constant_array(load_dates, DATE), lambda day: day <= F.col(date_column)
        )
        return F.greatest(F.array_size(dates_as_of), F.lit(1))

    product_window = Window.partitionBy("product_id").orderBy("batch_no")
    valid_from_batch = F.when(
        F.lag("batch_no").over(product_window).isNull(), 1
    ).otherwise(F.col("batch_no"))
    valid_to_batch = (
        F.lead("batch_no", default=len(load_dates) + 1).over(product_window) - 1
    )
    current_category = F.when(
        F.col("batch_no") == len(load_dates), F.col("product_category_name")
    )
    effective_versions = (
        product_batches.withColumn("batch_no", get_batch_number("ingest_date"))
        .select(
            "product_id",
            F.col("ingest_date").alias("product_ingest_date"),
            F.col("product_category_name").alias("category_at_purchase"),
            F.max(current_category)
            .over(Window.partitionBy("product_id"))
            .alias("current_category"),
            F.sequence(valid_from_batch, valid_to_batch).alias("covered"),
        )
        .withColumn("batch_no", F.explode("covered"))
        .drop("covered")
    )
    purchases = (
        orders.filter(F.col("order_purchase_ts").isNotNull())
        .select(
            "order_id",
            truncate_to_day("order_purchase_ts").alias("order_purchase_date"),
        )
        .withColumn("batch_no", get_batch_number("order_purchase_date"))
    )
    sold_items = lookup_join(
        items.select("order_id", "order_item_id", "product_id"),
        purchases,
        "order_id",
        "inner",
    )
    return lookup_join(
        sold_items, effective_versions, ["product_id", "batch_no"], skew_of=items
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "order_purchase_date",
        "product_ingest_date",
        "category_at_purchase",
        "current_category",
    )
