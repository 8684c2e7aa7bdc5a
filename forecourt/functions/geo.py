"""Geospatial helpers based on a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that ``lat`` and ``lon`` are both non-null and in range."""
    return F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)


def site_id() -> Column:
    """Encode each distinct valid location as a unique integer id."""
    lat_index = ((F.col("lat") + 90) * 1_000_000).cast("long")
    lon_index = ((_normalized_longitude() + 180) * 1_000_000).cast("long")
    return lat_index * 1_000_000_000 + lon_index


def cartesian_coordinates() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to geocentric Cartesian coordinates in km.

    This avoids discontinuities at the antimeridian and the poles.
    """
    lat = F.radians(F.col("lat").cast("double"))
    lon = F.radians(_normalized_longitude().cast("double"))
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(great_circle_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def _normalized_longitude() -> Column:
    """Return ``lon``, normalized to 0 at the poles, where all longitudes coincide."""
    return F.when(F.abs("lat") < 90, F.col("lon")).otherwise(0)
