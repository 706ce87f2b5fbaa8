"""Arrival delay based on transit time, which also captures detours and slowdowns that hold detection misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.movements import with_movement
from glidepath.analytics.tracks import (
    MAX_PLAUSIBLE_SPEED,
    filter_polled_reports,
    with_legs,
)
from glidepath.functions.utc import periods_between
from glidepath.models.staging import bearing_from_airport
from glidepath.operators.rows import union_by_name
from glidepath.operators.sequences import with_previous_unbounded
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import checkpoint, materialise

# Transit time is measured from 40 nautical miles out. The fastest 20% of arrivals per sector count as unimpeded.
ENTRY_RING_KM = 74.08
UNIMPEDED_PERCENTILE = 0.2
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")

_INPUT_COLUMNS = (
    "icao24",
    "poll_timestamp",
    "polled_at_ts",
    "callsign_clean",
    "latitude",
    "longitude",
    "baro_altitude",
    "distance_km",
    "on_ground",
)


def _sector(settings: Settings) -> Column:
    sector_index = F.floor(
        F.degrees(bearing_from_airport(settings)) / (360 / len(SECTORS)) + 0.5
    )
    return F.get(F.lit(list(SECTORS)), F.pmod(sector_index, len(SECTORS)).cast("int"))


def _has_entered_ring(ring_km: float) -> Column:
    """Check whether the aircraft flew into the ring on this leg, ignoring jumps back from a bad position."""
    previous_km = F.col("previous.distance_km")
    current_km = F.col("distance_km")
    is_plausible = (previous_km - current_km) * 1000 <= F.col(
        "leg_seconds"
    ) * MAX_PLAUSIBLE_SPEED
    return (
        ~F.col("on_ground").eqNullSafe(True)
        & (previous_km > ring_km)
        & (current_km <= ring_km)
        & is_plausible
    )


def compute_arrival_times(
    staged: DataFrame, ring_km: float = ENTRY_RING_KM, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each landing with the time and sector of its track's latest ring entry, using an unbounded lookback.

    If there is no entry, the entry and transit times are null and `untimed_reason` is set: 'local_flight' if the
    aircraft has not left the ring since its last movement, or 'first_seen_inside' if its track starts inside the ring.
    """
    points = materialise(filter_polled_reports(staged).select(*_INPUT_COLUMNS))
    event_type = (
        F.when(F.isnull("previous"), "track_start")
        .when(_has_entered_ring(ring_km), "entry")
        .alias("event")
    )
    # Use half-second ticks so that a movement sorts after a track event from the same report.
    track_events = with_legs(points, ["distance_km"], settings).select(
        "icao24",
        "polled_at_ts",
        event_type,
        _sector(settings).alias("sector"),
        (F.col("poll_timestamp") * 2).alias("tick"),
    )
    movements = with_movement(points).selectExpr(
        "icao24",
        "polled_at_ts",
        "movement AS event",
        "callsign",
        "poll_timestamp * 2 + 1 AS tick",
    )
    events = union_by_name([track_events, movements]).where("event IS NOT NULL")
    previous_event = F.col("previous.event")
    entry = F.when(previous_event == "entry", F.col("previous"))
    reason = F.when(previous_event == "track_start", "first_seen_inside").when(
        previous_event != "entry", "local_flight"
    )
    return (
        with_previous_unbounded(
            events, ["icao24"], "tick", ("event", "sector", "polled_at_ts")
        )
        .where("event = 'landing'")
        .select(
            "icao24",
            F.col("polled_at_ts").alias("landed_at"),
            "callsign",
            entry["polled_at_ts"].alias("entered_at"),
            entry["sector"].alias("entry_sector"),
            periods_between(entry["polled_at_ts"], "polled_at_ts", 1).alias(
                "transit_seconds"
            ),
            reason.alias("untimed_reason"),
        )
    )


def with_extra_time(
    arrivals: DataFrame, percentile: float = UNIMPEDED_PERCENTILE
) -> DataFrame:
    """Add the sector's unimpeded transit time and each arrival's extra time to the `compute_arrival_times` output.

    Transit times are whole seconds, so the exact percentile needs at most one counter per second of the longest one.
    """
    arrival_times = checkpoint(arrivals)
    baselines = arrival_times.groupBy("entry_sector").agg(
        F.percentile("transit_seconds", percentile).alias("unimpeded_seconds")
    )
    extra_seconds = F.greatest("transit_seconds", "unimpeded_seconds") - F.col(
        "unimpeded_seconds"
    )
    # Safe to broadcast: there is one row for each of the eight sectors.
    joined = arrival_times.join(F.broadcast(baselines), "entry_sector", "left")
    return joined.select(
        *arrival_times.columns,
        "unimpeded_seconds",
        extra_seconds.alias("extra_seconds")
    )
