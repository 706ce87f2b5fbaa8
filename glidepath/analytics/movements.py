"""Landings, take-offs and turnaround times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.tracks import filter_polled_reports
from glidepath.functions import utc
from glidepath.functions.aviation import traffic_period
from glidepath.operators.sequences import with_next, with_previous

# A change in `on_ground` counts as a movement if the two reports are within MAX_GAP_SECONDS of each other
# and the on-ground report is within AIRFIELD_KM of the airport.
MAX_GAP_SECONDS = 300
AIRFIELD_KM = 10


def with_movement(staged: DataFrame) -> DataFrame:
    """Keep reports with a poll timestamp and ground flag, adding the `previous` report and the `movement` since it.

    `movement` is 'landing', 'takeoff' or null. `callsign` is `callsign_clean`, falling back to the previous report's.
    """
    valid_reports = filter_polled_reports(staged).where("on_ground IS NOT NULL")
    lag_columns = ("poll_timestamp", "on_ground", "distance_km", "callsign_clean")
    is_on_ground = F.col("on_ground")
    ground_report_km = F.when(is_on_ground, F.col("distance_km")).otherwise(
        F.col("previous.distance_km")
    )
    is_movement = (is_on_ground != F.col("previous.on_ground")) & (
        ground_report_km <= AIRFIELD_KM
    )
    return with_previous(
        valid_reports, ["icao24"], "poll_timestamp", MAX_GAP_SECONDS, lag_columns
    ).withColumns(
        {
            "movement": F.when(
                is_movement, F.when(is_on_ground, "landing").otherwise("takeoff")
            ),
            "callsign": F.coalesce("callsign_clean", "previous.callsign_clean"),
        }
    )


def detect_movements(staged: DataFrame) -> DataFrame:
    """Detect landings and take-offs as `on_ground` transitions whose on-ground report is on the airfield."""
    period = traffic_period(utc.hour_of("polled_at_ts")).alias("traffic_period")
    movements = with_movement(staged).where("movement IS NOT NULL")
    return movements.select(
        "icao24",
        F.col("polled_at_ts").alias("movement_at"),
        "movement",
        "callsign",
        period,
    )


def pair_turnarounds(movements: DataFrame, max_seconds: int = utc.DAY) -> DataFrame:
    """Return every landing, paired with the aircraft's next movement if that is a take-off within `max_seconds`."""
    with_epoch_seconds = movements.withColumn("second", F.unix_seconds("movement_at"))
    departure = F.when(F.col("next.movement") == "takeoff", F.col("next"))
    return (
        with_next(
            with_epoch_seconds,
            ["icao24"],
            "second",
            max_seconds,
            ("movement", "movement_at", "callsign"),
        )
        .where("movement = 'landing'")
        .select(
            "icao24",
            F.col("movement_at").alias("landed_at"),
            F.col("callsign").alias("inbound_callsign"),
            departure["movement_at"].alias("departed_at"),
            departure["callsign"].alias("outbound_callsign"),
            utc.periods_between(
                "movement_at", departure["movement_at"], utc.MINUTE
            ).alias("ground_minutes"),
        )
    )
