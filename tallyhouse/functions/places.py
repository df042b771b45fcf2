"""Coordinate parsing and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371


def parse_coordinate(column: str, limit: int) -> Column:
    """Parse a coordinate string. Returns null unless it is a plain decimal number in ``[-limit, limit]``."""
    value = F.when(
        F.col(column).rlike(r"\A *[+-]?\d+(\.\d+)? *\z"),
        F.col(column).try_cast("double"),
    )
    return F.when(F.abs(value) <= limit, value)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two ``lat``/``lng`` structs using the haversine formula."""

    def haversine(axis: str) -> Column:
        return F.pow(F.sin(F.radians(end[axis] - start[axis]) / 2), 2)

    hav_angle = haversine("lat") + F.cos(F.radians(start["lat"])) * F.cos(
        F.radians(end["lat"])
    ) * haversine("lng")
    # Clamp to 1: floating-point error can push the haversine slightly above it for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1).otherwise(hav_angle)))
    )
