"""Great-circle distance and speed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Unrounded great-circle distance in km. Differences are taken in degrees, then converted.

    The haversine term is clamped at 1 so rounding noise can never produce NaN.
    """
    h = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def speed_kmh(distance_km: Column, duration_seconds: Column) -> Column:
    """Km per hour to one decimal, only for trips over 60 s and over 0.1 km; otherwise NULL."""
    return F.when(
        (duration_seconds > 60) & (distance_km > 0.1),
        F.round(distance_km / (duration_seconds.cast("double") / 3600.0), 1),
    )
