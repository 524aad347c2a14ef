"""Geospatial column expressions using a spherical Earth model.

Grids are defined in 3D Cartesian space rather than in degrees, so cells have a uniform size and
the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    conv,
    cos,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
LATITUDE = "latitude"
LONGITUDE = "longitude"
AXES = ("x", "y", "z")

_Z_ORDER_STEPS = 2**31 - 1


def coordinates_in_range() -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180] degrees."""
    return col(LATITUDE).between(-90, 90) & col(LONGITUDE).between(-180, 180)


def is_origin() -> Column:
    """Check whether both coordinates are 0, which sources use as a placeholder for "unknown"."""
    return (col(LATITUDE) == 0) & (col(LONGITUDE) == 0)


def has_valid_coordinates() -> Column:
    """Check that the coordinates are in range and not the (0, 0) placeholder."""
    return coordinates_in_range() & ~is_origin()


def position() -> Column:
    """Return the row's latitude and longitude as a struct."""
    return struct(LATITUDE, LONGITUDE)


def distance_km(start: Column, end: Column) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(end[LATITUDE] - start[LATITUDE]) / 2)
    sin_half_dlon = sin(radians(end[LONGITUDE] - start[LONGITUDE]) / 2)
    cos_lat_product = cos(radians(start[LATITUDE])) * cos(radians(end[LATITUDE]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def to_cartesian() -> dict[str, Column]:
    """Convert the row's coordinates to Earth-centred ``x``, ``y`` and ``z`` in kilometres."""
    latitude = radians(LATITUDE)
    longitude = radians(LONGITUDE)
    axis_distance_km = EARTH_RADIUS_KM * cos(latitude)
    return {
        "x": axis_distance_km * cos(longitude),
        "y": axis_distance_km * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def grid_cell(cell_size_km: Column | float, offset_km: Column | float = 0.0) -> Column:
    """Return the 3D grid cell that contains the row's ``x``, ``y`` and ``z``."""
    return struct(
        *(floor((col(axis) + offset_km) / cell_size_km).alias(axis) for axis in AXES)
    )


def z_order_index() -> Column:
    """Compute the row's Z-order (Morton) index, which largely preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero between adjacent bits for interleaving.
        return conv(F.bin(floor(fraction * _Z_ORDER_STEPS)), 4, 10).cast("long")

    return 2 * spread_bits((col(LATITUDE) + 90) / 360) + spread_bits(
        (col(LONGITUDE) + 180) / 360
    )
