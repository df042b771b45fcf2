"""CORE tables built from a folder of staged tables and stored in the session's shared folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.core import locations
from tallyhouse.defaults import ROLLBACK_CUTOFFS
from tallyhouse.ingest.landing import land_deliveries
from tallyhouse.operators.frames import union_all
from tallyhouse.quality.consistency import compute_control_totals
from tallyhouse.schema import (
    DATE,
    FACT_ORDERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import Deliveries
from tallyhouse.sources.staging import Staging
from tallyhouse.sources.warehouse import Warehouse


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the geolocation feed and return one city, state and coordinate pair per zip prefix."""
    deliveries = Deliveries.from_tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    land_deliveries(deliveries, warehouse.raw, deliveries.load_dates(), [GEOLOCATION])
    return locations.rebuild_locations(warehouse).read()
