"""Distances, bearings and bounding boxes on a spherical Earth. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glidepath.functions.numbers import nan_to_null, round_half_away
from glidepath.settings import WORLD, Box

EARTH_RADIUS_KM = 6371.01


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the unrounded haversine distance in km, or null if any coordinate is missing."""
    sin_half_delta_lat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_delta_lon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_delta_lat**2
        + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * sin_half_delta_lon**2
    )
    has_coordinates = nan_to_null(lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(
        has_coordinates,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))),
    )


def distance_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, digits: int = 3
) -> Column:
    """Return the great-circle distance in km, rounded to the nearest metre by default."""
    return round_half_away(great_circle_km(lat1, lon1, lat2, lon2), digits)


def bearing_radians(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the initial bearing from the first position to the second, in radians clockwise from north."""
    lat1_rad = F.radians(lat1)
    lat2_rad = F.radians(lat2)
    delta_lon = F.radians(lon2 - lon1)
    north_component = F.cos(lat1_rad) * F.sin(lat2_rad) - F.sin(lat1_rad) * F.cos(
        lat2_rad
    ) * F.cos(delta_lon)
    return F.atan2(F.sin(delta_lon) * F.cos(lat2_rad), north_component)


def turn_degrees(before: Column, after: Column) -> Column:
    """Return the shortest signed heading change, in [-180, 180). Clockwise is positive."""
    return F.pmod(after - before + 180, 360) - 180


def in_bounding_box(box: Box) -> Column:
    """Return whether `latitude` and `longitude` are inside the box. False or null if either is missing."""
    return F.col("latitude").between(box.south, box.north) & F.col("longitude").between(
        box.west, box.east
    )


def has_invalid_position() -> Column:
    """Return whether a row's position is missing or out of range. The result is never null."""
    return ~F.coalesce(in_bounding_box(WORLD), F.lit(False))
