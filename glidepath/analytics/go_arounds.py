"""Detect go-arounds (aborted approaches) and whether the aircraft then landed or diverted."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.arrivals import ENTRY_RING_KM
from glidepath.analytics.movements import AIRFIELD_KM
from glidepath.analytics.tracks import MAX_PLAUSIBLE_SPEED, with_legs
from glidepath.functions.utc import periods_between
from glidepath.operators.sequences import with_previous_unbounded
from glidepath.settings import DEFAULTS, Settings

# In metres per second. Near the ground, a higher vertical speed indicates a faulty reading.
_MAX_VERTICAL_SPEED = 15


@dataclass(frozen=True)
class ApproachThresholds:
    """Altitude and distance limits for the 'final' (descending inbound) and 'aloft' flight phases.

    Altitudes are barometric, so add the airport's elevation. The gap between the two altitudes provides hysteresis,
    so that small fluctuations are not counted as go-arounds.
    """

    final_ceiling_m: float = 500
    final_km: float = 15
    aloft_floor_m: float = 700
    aloft_km: float = 30


def _classify_flight_phase(thresholds: ApproachThresholds) -> Column:
    """Classify a leg's endpoint as 'track_start', 'ground', 'leaving', 'final' or 'aloft'; null if none or unclear."""
    altitude, distance_km, climb_m, leg_seconds = map(
        F.col, ("baro_altitude", "distance_km", "climb_m", "leg_seconds")
    )
    is_plausible_rate = F.abs(climb_m) <= leg_seconds * _MAX_VERTICAL_SPEED
    is_approaching = (
        is_plausible_rate
        & (climb_m < 0)
        & (distance_km < F.col("previous.distance_km"))
    )
    return (
        F.when(F.isnull("previous"), "track_start")
        .when(F.col("on_ground"), F.when(distance_km <= AIRFIELD_KM, "ground"))
        .when(F.col("leg_km") * 1000 > leg_seconds * MAX_PLAUSIBLE_SPEED, None)
        .when(
            (distance_km > ENTRY_RING_KM)
            & (distance_km > F.col("previous.distance_km")),
            "leaving",
        )
        .when(
            is_approaching
            & (altitude <= thresholds.final_ceiling_m)
            & (distance_km <= thresholds.final_km),
            "final",
        )
        .when(
            is_plausible_rate
            & (altitude >= thresholds.aloft_floor_m)
            & (distance_km <= thresholds.aloft_km),
            "aloft",
        )
    )


def find_go_arounds(
    staged: DataFrame,
    thresholds: ApproachThresholds = ApproachThresholds(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per go-around, where a track on final approach climbs again without touching down.

    The time, altitude and distance come from the last descending report. `outcome` is based on the track's next
    event, with no time limit: 'landed', 'went_around_again', 'diverted' if it flies outbound beyond 40 nautical miles,
    or 'lost' if the track ends first. Differing callsigns indicate two aircraft sharing an address, and are excluded.
    """
    final_report = F.col("final")
    next_event = F.col("previous")
    lag_columns = (
        "phase",
        "polled_at_ts",
        "callsign_clean",
        "baro_altitude",
        "distance_km",
    )
    legs = with_legs(staged, ["distance_km"], settings).withColumn(
        "phase", _classify_flight_phase(thresholds)
    )
    phases = legs.where("phase IS NOT NULL").select(
        "icao24", "poll_timestamp", *lag_columns
    )
    is_same_flight = F.coalesce(
        F.upper(final_report["callsign_clean"]) == F.upper("callsign_clean"),
        F.lit(True),
    )
    is_go_around = (
        (final_report["phase"] == "final")
        & (F.col("phase") == "aloft")
        & is_same_flight
    )
    events = (
        with_previous_unbounded(phases, ["icao24"], "poll_timestamp", lag_columns)
        .withColumnRenamed("previous", "final")
        .withColumns(
            {
                "event": F.when(is_go_around, "go_around").otherwise(F.col("phase")),
                "event_at": F.when(
                    is_go_around, final_report["polled_at_ts"]
                ).otherwise(F.col("polled_at_ts")),
                "backwards": -F.col("poll_timestamp"),
            }
        )
        .where("event NOT IN ('final', 'aloft')")
    )
    outcome = (
        F.when(next_event["event"] == "ground", "landed")
        .when(next_event["event"] == "go_around", "went_around_again")
        .when(next_event["event"] == "leaving", "diverted")
    )
    outcome_at = F.when(outcome.isNotNull(), next_event["event_at"])
    return (
        with_previous_unbounded(events, ["icao24"], "backwards", ("event", "event_at"))
        .where("event = 'go_around'")
        .select(
            "icao24",
            F.col("event_at").alias("broken_off_at"),
            F.coalesce(final_report["callsign_clean"], "callsign_clean").alias(
                "callsign"
            ),
            final_report["baro_altitude"].alias("altitude_m"),
            final_report["distance_km"].alias("distance_km"),
            outcome.otherwise("lost").alias("outcome"),
            outcome_at.alias("outcome_at"),
            periods_between("event_at", outcome_at, 1).alias("seconds_to_outcome"),
        )
    )
