"""Derived flight fields and shared arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_HAUL_MILES = 1000.0
EARTH_RADIUS_MILES = 3958.8


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_long_haul(distance: Column | str, miles: float = LONG_HAUL_MILES, otherwise=None) -> Column:
    """True when the distance is strictly over ``miles``; otherwise null (or ``otherwise``)."""
    return F.when(_c(distance) > F.lit(miles), F.lit(True)).otherwise(
        F.lit(otherwise).cast("boolean")
    )


def day_part(hour: Column | str) -> Column:
    """Label of the day part of a departure hour.

    At most 3 or at least 21 is Night, 4-8 Morning, 9-14 Daytime, 15-20 Evening,
    a missing hour Unknown.
    """
    h = _c(hour)
    return (
        F.when(h.isNull(), F.lit("Unknown"))
        .when((h <= 3) | (h >= 21), F.lit("Night"))
        .when(h <= 8, F.lit("Morning"))
        .when(h <= 14, F.lit("Daytime"))
        .otherwise(F.lit("Evening"))
    )


def percentage(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """part / total as doubles, times 100, rounded half up to ``scale`` places (in that order)."""
    ratio = F.try_divide(_c(part).cast("double"), _c(total).cast("double"))
    return F.round(ratio * F.lit(100.0), scale)


def elapsed_hours(departure_hour: Column | str, arrival_hour: Column | str) -> Column:
    """Hours between departure and arrival hour, wrapping past midnight.

    ``arrival - departure`` when departure <= arrival, else ``arrival + 24 - departure``.
    Equal hours give 0; minutes and time zones are not known and are ignored.
    """
    dep = _c(departure_hour).cast("double")
    arr = _c(arrival_hour).cast("double")
    return F.when(dep <= arr, arr - dep).when(dep > arr, arr + F.lit(24.0) - dep)


def great_circle_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance in miles between two points given in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
