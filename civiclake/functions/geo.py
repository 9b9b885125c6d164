"""Spatial grid cells and great-circle distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from civiclake.vocabulary import LATITUDE_RANGE, LONGITUDE_RANGE

EARTH_RADIUS_METRES = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are within the country's bounding box."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


def grid_cell(cells_per_degree: float) -> Column:
    """Return a row's grid cell as a struct of ``cell_y`` and ``cell_x``, or null outside the country."""
    cell = F.struct(
        F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    )
    return F.when(has_valid_coordinates(), cell)


def _haversine(delta_lat: Column, delta_lon: Column, cos_product: Column) -> Column:
    lat_term, lon_term = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (delta_lat, delta_lon)
    )
    return lat_term + cos_product * lon_term


def _distance_bounds(value: Column, low: Column, high: Column) -> tuple[Column, Column]:
    return F.greatest(low - value, value - high, F.lit(0.0)), F.greatest(
        value - low, high - value
    )


def box_in_range(
    latitude: Column, longitude: Column, bbox: Column, radius_metres: float
) -> tuple[Column, Column]:
    """Return whether a bounding box may overlap a point's great-circle radius, and whether it is fully inside.

    ``bbox`` is a struct of ``south``, ``north``, ``west`` and ``east``, and must not cross the
    antimeridian. If it is a single point, the two results are equal and exact.
    """
    threshold = math.sin(radius_metres / EARTH_RADIUS_METRES / 2) ** 2
    min_dlat, max_dlat = _distance_bounds(latitude, bbox.south, bbox.north)
    min_dlon, max_dlon = _distance_bounds(longitude, bbox.west, bbox.east)
    max_cos, min_cos = (
        F.cos(F.radians(latitude)) * F.cos(F.radians(abs_latitude))
        for abs_latitude in _distance_bounds(F.lit(0.0), bbox.south, bbox.north)
    )
    return (
        _haversine(min_dlat, min_dlon, min_cos) <= threshold,
        _haversine(max_dlat, max_dlon, max_cos) <= threshold,
    )
