"""Distances on a spherical Earth. Coordinates are in degrees."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.names import ColumnOrName, as_column
from spokeflow.schemas import END_COORDINATE_COLUMNS, START_COORDINATE_COLUMNS

EARTH_RADIUS_KM = 6371.0


def is_finite(*cols: ColumnOrName) -> Column:
    """Check whether every value is finite. NaN fails because Spark sorts it above infinity."""
    return reduce(and_, (F.abs(col) < math.inf for col in cols))


def is_valid_coordinate(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check that a coordinate is in range and not (0, 0), which docks send without a GPS fix."""
    lat, lon = F.abs(lat), F.abs(lon)
    return F.coalesce((lat <= 90) & (lon <= 180) & (lat + lon > 0), F.lit(False))


def central_angle_cos(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the cosine of the angle between two points, using the spherical law of cosines."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    delta_lon = F.radians(lon1) - F.radians(lon2)
    return F.sin(phi1) * F.sin(phi2) + F.cos(phi1) * F.cos(phi2) * F.cos(delta_lon)


def great_circle_km(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    radius: float = EARTH_RADIUS_KM,
    guard: bool = True,
) -> Column:
    """Return the great-circle distance: exactly 0 for identical points, null for non-finite input.

    Floating-point error can push the cosine of a zero angle just above 1. Unless ``guard`` clamps
    it, the distance is NaN, which propagates to every average that includes it. ``guard=False``
    exists to reproduce previously published figures. Neither mode validates coordinate ranges.
    """
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    cosine = central_angle_cos(lat1, lon1, lat2, lon2)
    if not guard:
        return F.acos(cosine) * radius
    # least and greatest skip nulls, so only clamp when all coordinates are non-null and finite.
    all_finite = is_finite(lat1, lon1, lat2, lon2)
    angle = F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))
    return F.when(
        all_finite,
        F.when((lat1 == lat2) & (lon1 == lon2), 0.0).otherwise(angle * radius),
    )


def trip_distance(guard: bool = True) -> Column:
    """Return the great-circle distance in kilometres between a curated trip's start and end."""
    return great_circle_km(
        *START_COORDINATE_COLUMNS, *END_COORDINATE_COLUMNS, guard=guard
    )


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, avoiding edge cases at the poles and antimeridian."""
    phi, lam = F.radians(lat), F.radians(lon)
    axis_distance = F.cos(phi) * EARTH_RADIUS_KM
    return (
        axis_distance * F.cos(lam),
        axis_distance * F.sin(lam),
        F.sin(phi) * EARTH_RADIUS_KM,
    )
