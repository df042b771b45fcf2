"""Warehouse pipeline runs over a directory of deliveries and staging tables.

The input directory is read-only. Each query uses a new warehouse in the session's shared folder.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schema
from tallyhouse.defaults import LOAD_DATE
from tallyhouse.ingest.landing import land_deliveries
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.plans import bootstrap
from tallyhouse.plans.catalogue import correct_catalogue, store_catalogue
from tallyhouse.plans.staging_rebuild import StagingRebuild
from tallyhouse.scratch import materialize
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a warehouse, load its staging layer, rerun the bootstrap and describe its tables."""
    warehouse = Warehouse.scratch(spark)
    prefix = f"warehouse_{uuid.uuid4().hex}_"
    try:
        bootstrap.bootstrap_warehouse(warehouse, prefix)
        warehouse.import_staging(Staging(spark, data_dir))
        bootstrap.bootstrap_warehouse(warehouse, prefix)
        return materialize(bootstrap.describe_tables(spark, prefix))
    finally:
        for layer in bootstrap.LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{layer} CASCADE")


def stg_rebuild_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: rebuild staging from RAW, stop halfway, then resume from the ledger in a second run."""
    warehouse = Warehouse.scratch(spark)
    deliveries = Deliveries.from_tables(spark, data_dir)
    landed = land_deliveries(
        deliveries, warehouse.raw, deliveries.load_dates(), schema.STAGED_FEEDS
    )
    StagingRebuild(warehouse, "drill").run(stop_after=len(landed) // 2)
    resumed_rebuild = StagingRebuild(warehouse, "drill")
    resumed_rebuild.run()
    return resumed_rebuild.report()


def catalogue_correction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product dimension and history, carry every ``products.csv`` into them and mark what changed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.import_staging(Staging(spark, data_dir), [schema.PRODUCTS])
    store_catalogue(warehouse)
    deliveries = Deliveries.from_tables(spark, data_dir)
    return correct_catalogue(deliveries, warehouse, deliveries.load_dates()).versions
