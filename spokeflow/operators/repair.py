"""Repair trips using values from other trips, so faulty docks do not distort the statistics."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.aggregates import best_by
from spokeflow.functions.geo import (
    EARTH_RADIUS_KM,
    central_angle_cos,
    is_valid_coordinate,
)
from spokeflow.functions.times import measurement_year, parse_us_timestamp
from spokeflow.operators.skew import lookup_join
from spokeflow.sources.scratch import materialize

_SIDES = ("start", "end")
_CANONICAL_COLUMNS = ("usual_name", "usual_lat", "usual_lon")
_TIME_COLUMNS = ("starttime", "stoptime")
# Supported repairs, in the order they appear in the ``repairs`` column.
REPAIRS = (*_TIME_COLUMNS, "start_name", "start_position", "end_name", "end_position")


def _with_iso_times(trips: DataFrame) -> DataFrame:
    """Convert ``month/day/yyyy`` timestamps to ISO, as their year would otherwise be null."""
    for name in _TIME_COLUMNS:
        iso = F.when(F.col(name).contains("/"), parse_us_timestamp(name).cast("string"))
        updates = {name: F.coalesce("iso", name), f"mended_{name}": F.isnotnull("iso")}
        trips = trips.withColumn("iso", iso).withColumns(updates).drop("iso")
    return trips


def _station_columns(side: str) -> list[str]:
    return [
        f"{side}_station_{suffix}" for suffix in ("id", "name", "latitude", "longitude")
    ]


def _has_text(col_name: str) -> Column:
    return F.coalesce(F.trim(col_name) != "", F.lit(False))


def _canonical_station_attributes(trips: DataFrame) -> DataFrame:
    """Return the most frequent valid (name, position) pair per ``station_id`` and ``year``."""
    stack_args = ", ".join(name for side in _SIDES for name in _station_columns(side))
    stations = trips.selectExpr(
        "year",
        f"stack(2, {stack_args}) AS (station_id, {', '.join(_CANONICAL_COLUMNS)})",
    )
    is_valid = _has_text("usual_name") & is_valid_coordinate("usual_lat", "usual_lon")
    return (
        stations.filter(F.isnotnull("station_id") & is_valid)
        .groupBy(*stations.columns)
        .count()
        .groupBy("station_id", "year")
        .agg(best_by(["count"], _CANONICAL_COLUMNS).alias("look"))
        .select("station_id", "year", "look.*")
    )


def _with_repaired_station(
    trips: DataFrame, stations: DataFrame, side: str, max_km: float
) -> DataFrame:
    station_id, name, lat, lon = _station_columns(side)
    station_lookup = stations.withColumnRenamed("station_id", station_id)
    has_canonical = F.isnotnull("usual_name")
    cosine = central_angle_cos(lat, lon, "usual_lat", "usual_lon")
    is_outlier = cosine < math.cos(max_km / EARTH_RADIUS_KM)
    repair_flags = {
        f"mended_{side}_name": has_canonical & ~_has_text(name),
        f"mended_{side}_position": has_canonical
        & (~is_valid_coordinate(lat, lon) | is_outlier),
    }
    updates = {
        name: F.expr(f"if(mended_{side}_name, usual_name, {name})"),
        lat: F.expr(f"if(mended_{side}_position, usual_lat, {lat})"),
        lon: F.expr(f"if(mended_{side}_position, usual_lon, {lon})"),
    }
    return (
        lookup_join(trips, station_lookup, [station_id, "year"], "left")
        .withColumns(repair_flags)
        .withColumns(updates)
        .drop(*_CANONICAL_COLUMNS)
    )


def repair_trips(trips: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Return all trips, repaired where possible, with the applied ``repairs`` (null if none).

    US-format timestamps are converted to ISO. For a start or end station with an ID, a missing
    name is filled with the station's canonical name for that year. Coordinates are replaced with
    the canonical position if they are invalid or more than ``max_km`` from it, e.g. when latitude
    and longitude are swapped. A station that only moved within that distance is left unchanged.
    """
    df = _with_iso_times(trips).withColumn("year", measurement_year())
    stations = materialize(_canonical_station_attributes(df), "looks")
    for side in _SIDES:
        df = _with_repaired_station(df, stations, side, max_km)
    repair_names = F.concat_ws(
        ",", *(F.when(F.col(f"mended_{name}"), name) for name in REPAIRS)
    )
    return df.select(*trips.columns, F.nullif(repair_names, F.lit("")).alias("repairs"))
