"""Staging: validate, deduplicate and enrich raw rows. All other models build on this layer."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.functions import utc
from glidepath.functions.aviation import altitude_band, feet, is_peak_hour, knots
from glidepath.functions.geo import bearing_radians, distance_km, in_bounding_box
from glidepath.functions.numbers import nan_to_null
from glidepath.functions.text import empty_to_null, trim_white_space
from glidepath.operators.rows import latest
from glidepath.schemas import RAW_SCHEMA, REPORT_KEY
from glidepath.settings import DEFAULTS, WORLD, Settings
from glidepath.sources.messages import source_position_columns

_CONTENT_HASH = "content_hash"
_STAGED_FIELDS = tuple(name for name in RAW_SCHEMA.names if name != "sensors")
_TEXT_FIELDS = ("callsign", "origin_country")
_MEASUREMENT_FIELDS = (
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
)


@cache
def is_valid() -> Column:
    """Return whether a raw row has an ICAO address, an ingestion time and valid coordinates."""
    return F.isnotnull("icao24") & F.isnotnull("ingested_at") & in_bounding_box(WORLD)


def version_order_columns(raw: DataFrame) -> list[str]:
    """Return the columns that order a report's versions: ingestion time, source position, then any content hash."""
    return [
        "ingested_at",
        *source_position_columns(raw),
        *({_CONTENT_HASH} & set(raw.columns)),
    ]


def break_ties(raw: DataFrame) -> DataFrame:
    """Add a content hash as a deterministic tie-breaker for versions with the same ingestion time and offset.

    Such rows are exact duplicates unless a file is corrupt. Hashing requires reading all columns, so it is opt-in.
    """
    return raw.withColumn(_CONTENT_HASH, F.xxhash64(*_STAGED_FIELDS))


def _airport_coordinates(settings: Settings) -> tuple[Column, Column]:
    return F.lit(settings.airport_latitude), F.lit(settings.airport_longitude)


@cache
def _staged_columns(settings: Settings) -> tuple[Column, ...]:
    columns = {name: F.col(name) for name in _STAGED_FIELDS}
    columns |= {name: trim_white_space(name) for name in _TEXT_FIELDS}
    columns |= {name: nan_to_null(name) for name in _MEASUREMENT_FIELDS}
    columns |= {
        "ingested_date": utc.date_of("ingested_at"),
        "polled_at_ts": utc.from_epoch(columns["poll_timestamp"]),
        "callsign_clean": empty_to_null(columns["callsign"]),
        "altitude_band": altitude_band(columns["on_ground"], columns["baro_altitude"]),
        "distance_km": distance_km(
            columns["latitude"],
            columns["longitude"],
            *_airport_coordinates(settings),
            digits=2
        ),
        "velocity_knots": knots(columns["velocity"]),
        "hour_utc": utc.hour_of("ingested_at"),
        "day_of_week": utc.weekday_of("ingested_at"),
    }
    return tuple(column.alias(name) for name, column in columns.items())


def enrich(
    raw: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Clean each raw row and add the derived columns. Columns named in `keep` are passed through."""
    return raw.select(*_staged_columns(settings), *keep)


def stage(
    raw: DataFrame, settings: Settings = DEFAULTS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest valid version of each report, enriched with the derived columns.

    Validation runs before deduplication, so an invalid version never supersedes a valid one.
    """
    return enrich(
        latest(raw.where(is_valid()), REPORT_KEY, version_order_columns(raw)),
        settings,
        keep,
    )


def is_near_airport(settings: Settings = DEFAULTS) -> Column:
    """Return whether a staged row is within the airport radius, based on its rounded distance."""
    return F.col("distance_km") <= settings.radius_km


def abs_vertical_rate() -> Column:
    """Return the absolute vertical rate of a staged row, treating null as 0."""
    return F.abs(F.coalesce("vertical_rate", F.lit(0.0)))


def bearing_from_airport(settings: Settings = DEFAULTS) -> Column:
    """Return the bearing from the airport to a row's position, in radians clockwise from north."""
    return bearing_radians(
        *_airport_coordinates(settings), F.col("latitude"), F.col("longitude")
    )


def to_aviation_units(staged: DataFrame) -> DataFrame:
    """Return the staged reports in feet and knots, with a peak-hour flag."""
    return staged.select(
        "source_offset",
        "icao24",
        feet(F.col("baro_altitude")).alias("baro_altitude_ft"),
        feet(F.col("geo_altitude")).alias("geo_altitude_ft"),
        "velocity_knots",
        is_peak_hour(F.col("hour_utc")).alias("is_peak_hour"),
    )
