"""Apply new and redelivered product files to the stored product dimension and its history."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.history.products import (
    DIM_PRODUCT_STABLE,
    merge_product_batches,
    restate_product_dimension,
)
from tallyhouse.history.versioned import PRODUCT_HISTORY
from tallyhouse.ingest.landing import LoadDates
from tallyhouse.ingest.loading import Verdict
from tallyhouse.plans.daily_load import land_and_load
from tallyhouse.schema import PRODUCTS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.warehouse import Warehouse

_VERSION_KEY = ["product_id", "valid_from"]


class CatalogueCorrection(NamedTuple):
    """The load result of each product file and the updated history, as returned by ``compare_versions``."""

    verdicts: Sequence[Verdict]
    versions: DataFrame


def store_catalogue(warehouse: Warehouse) -> None:
    """Write the stable-key dimension and the history from all staged product batches, each in one pass."""
    staging = warehouse.staging()
    steps = [restate_product_dimension, PRODUCT_HISTORY.extend]
    run_concurrently(warehouse.spark, lambda step: step(staging, warehouse), steps)


def correct_catalogue(
    deliveries: Deliveries, warehouse: Warehouse, load_dates: LoadDates = None
) -> CatalogueCorrection:
    """Load the product files for ``load_dates`` (default: today) and apply them to the dimension and history.

    New dates are merged incrementally, and reloading an already merged date restates both tables. Surrogate
    keys are preserved. Rejected files have no effect, and reloading the same files is idempotent.
    """
    dimension = warehouse.core_table(DIM_PRODUCT_STABLE)
    history = warehouse.core_table(PRODUCT_HISTORY.spec)
    dimension.recover()
    history.recover()
    keys_before = materialize(
        dimension.read().select("product_id", F.col("product_sk").alias("initial_sk"))
    )
    history_before = materialize(history.read())

    load_results = land_and_load(deliveries, warehouse, load_dates, [PRODUCTS])
    staging = warehouse.staging()
    steps = [merge_product_batches, PRODUCT_HISTORY.extend]
    run_concurrently(warehouse.spark, lambda step: step(staging, warehouse), steps)

    keys = (
        dimension.read()
        .select("product_id", "product_sk")
        .join(keys_before, "product_id", "left")
    )
    return CatalogueCorrection(
        load_results, compare_versions(history_before, history.read(), keys)
    )


def compare_versions(before: DataFrame, after: DataFrame, keys: DataFrame) -> DataFrame:
    """Return each version in ``after``, with its product's ``product_sk`` and ``initial_sk`` from ``keys``.

    ``change_type`` is ``insert`` if ``before`` has no version of the product with the same ``valid_from``,
    ``update`` if that version's attributes or ``valid_to`` differ, and ``same`` otherwise.
    """
    current_state = F.struct(*PRODUCTS.attributes, "valid_to")
    previous_state = F.col("earlier")
    change_type = (
        F.when(previous_state.isNull(), "insert")
        .when(previous_state.eqNullSafe(current_state), "same")
        .otherwise("update")
    )
    return (
        after.join(
            before.select(*_VERSION_KEY, current_state.alias("earlier")),
            _VERSION_KEY,
            "left",
        )
        .withColumn("change_type", change_type)
        .join(keys, "product_id")
        .select(
            "product_sk",
            "initial_sk",
            *PRODUCTS.columns,
            "valid_from",
            "valid_to",
            "change_type",
        )
    )
