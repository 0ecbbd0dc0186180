"""Great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km; the inner term is clamped to [0, 1] so
    antipodes give about 20015.09 km rather than NaN."""
    p1, p2 = F.radians(_as_column(lat1)), F.radians(_as_column(lat2))
    dphi = p2 - p1
    dlam = F.radians(_as_column(lon2)) - F.radians(_as_column(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))
