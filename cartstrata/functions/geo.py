"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance in km between points given in degrees; null if any input is."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # For antipodal points, floating-point error can push this above 1, where asin is undefined.
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
