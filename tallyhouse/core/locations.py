"""The location dimension, built directly from RAW because the geolocation feed has no primary key for staging."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.places import parse_coordinate
from tallyhouse.ingest.landing import scan_batch
from tallyhouse.operators.frames import create_local_dataframe
from tallyhouse.operators.ordering import exact_quantiles
from tallyhouse.schema import DIM_LOCATION, GEOLOCATION
from tallyhouse.scratch import materialize
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.sources.warehouse import Warehouse

_AXIS_LIMITS = {"lat": 90, "lng": 180}


def build_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's count of distinct valid points, most frequent city and state, and median coordinates.

    The median is robust to outliers, such as an address geocoded to another continent. Frequency ties
    are broken alphabetically, and a null city is chosen only if there is no alternative.
    """
    parsed = geolocation.withColumns(
        {axis: parse_coordinate(axis, limit) for axis, limit in _AXIS_LIMITS.items()}
    )
    valid = parsed.dropna(subset=["zip_code_prefix", *_AXIS_LIMITS])
    points = materialize(valid.select(*GEOLOCATION.columns).distinct())
    sort_key = F.struct(F.isnull("city"), -F.col("count"), "city", "state")
    top_cities = (
        points.groupBy("zip_code_prefix", "city", "state")
        .count()
        .groupBy("zip_code_prefix")
        .agg(F.min(sort_key).alias("place"), F.sum("count").alias("points_cnt"))
        .select("zip_code_prefix", "place.city", "place.state", "points_cnt")
    )
    coordinates = points.unpivot(
        "zip_code_prefix", list(_AXIS_LIMITS), "axis", "value"
    ).select(F.struct("zip_code_prefix", "axis").alias("series"), "value")
    median_coordinates = (
        exact_quantiles(coordinates, "series", "value", {"median": Fraction(1, 2)})
        .select("series.*", "median")
        .groupBy("zip_code_prefix")
        .pivot("axis", list(_AXIS_LIMITS))
        .max("median")
    )
    return top_cities.join(median_coordinates, "zip_code_prefix")


def rebuild_locations(warehouse: Warehouse, cutoff: date | None = None) -> StoredTable:
    """Rebuild the dimension from the latest readable, non-empty geolocation batch on or before ``cutoff``."""
    load_dates = [
        batch.file.ingest_date for batch in warehouse.raw.batches([GEOLOCATION])
    ]
    batches = (
        scan_batch(warehouse.raw, GEOLOCATION, day)
        for day in reversed(load_dates)
        if day <= (cutoff or day)
    )
    latest = next((df for df in batches if not df.isEmpty()), None)
    table = warehouse.core_table(DIM_LOCATION)
    table.replace(
        create_local_dataframe(warehouse.spark, [], DIM_LOCATION.ddl)
        if latest is None
        else build_zip_locations(latest)
    )
    return table
