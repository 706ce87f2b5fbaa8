"""Congestion metrics from holding sessions, by hour, holding stack and episode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.analytics.holds import compute_hold_intervals
from glidepath.functions.aviation import traffic_period
from glidepath.functions.utc import HOUR, floor_to, hour_of
from glidepath.models.holding import is_holding
from glidepath.models.staging import is_near_airport
from glidepath.operators.components import with_components
from glidepath.operators.encounters import count_encounters, link_encounters
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import checkpoint, materialise

# Concurrent sessions share a stack if their centres are within this radius, and a level if also within this height.
STACK_RADIUS_KM = 15
LEVEL_HEIGHT_M = 150


def _aggregate_hourly_queues(intervals: DataFrame) -> DataFrame:
    """Compute the number of intervals overlapping each hour, their seconds within it and their peak concurrency.

    Interval starts and ends are first aggregated to a net change per second. The queue length is the running sum
    of those changes within each hour.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    deltas = F.array(
        F.struct(
            F.greatest(start - hour * HOUR, F.lit(0)).alias("second"),
            F.lit(1).alias("change"),
        ),
        F.struct(
            F.least(end - hour * HOUR, F.lit(HOUR)).alias("second"),
            F.lit(-1).alias("change"),
        ),
    )
    return (
        intervals.where(start < end)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.floor(start / HOUR), F.floor((end - 1) / HOUR))),
        )
        .select(hour, F.inline(deltas))
        .groupBy(hour, "second")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("joining"),
        )
        .withColumn(
            "queue", F.sum("net").over(Window.partitionBy(hour).orderBy("second"))
        )
        .groupBy(hour)
        .agg(
            F.timestamp_seconds(hour * HOUR).alias("traffic_hour"),
            F.sum("joining").alias("session_count"),
            F.sum(-F.col("net") * F.col("second")).alias("hold_seconds"),
            F.max("queue").alias("max_concurrent"),
        )
        .drop("hour")
    )


def aggregate_holding_by_hour(
    staged: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the session count, total holding seconds and peak concurrency for each traffic hour.

    The staged data is scanned once and reduced to one row per aircraft and hour, plus one per poll spent holding.
    """
    hour = floor_to("ingested_at", HOUR).alias("traffic_hour")
    holding_poll = F.when(is_holding(settings), F.unix_seconds("polled_at_ts")).alias(
        "poll_timestamp"
    )
    observations = materialise(
        staged.where(is_near_airport(settings))
        .select(hour, "icao24", holding_poll)
        .distinct()
    )
    traffic = observations.groupBy("traffic_hour").agg(
        traffic_period(hour_of("traffic_hour")).alias("traffic_period"),
        F.count_distinct("icao24").alias("unique_aircraft_count"),
    )
    queues = _aggregate_hourly_queues(
        compute_hold_intervals(
            observations.where("poll_timestamp IS NOT NULL"), settings
        )
    )
    return traffic.join(queues, "traffic_hour", "left").fillna(0)


def _assign_session_ids(sessions: DataFrame) -> DataFrame:
    """Assign a unique id to each session. The checkpoint keeps the ids stable across downstream reads."""
    return checkpoint(
        sessions.select(
            F.monotonically_increasing_id().alias("id"),
            "icao24",
            "duration_minutes",
            F.unix_seconds("session_start").alias("start"),
            F.unix_seconds("session_end").alias("end"),
            F.col("centre_latitude").alias("latitude"),
            F.col("centre_longitude").alias("longitude"),
            F.col("avg_altitude_m").alias("height"),
        )
    )


def compute_stack_metrics(
    sessions: DataFrame,
    radius_km: float = STACK_RADIUS_KM,
    level_height_m: float = LEVEL_HEIGHT_M,
) -> DataFrame:
    """Count the nearby concurrent sessions for each session: in total, ahead in the queue and at the same level.

    Sessions of one aircraft never overlap, so the counts only include other aircraft.
    """
    sessions_with_ids = _assign_session_ids(sessions)
    return sessions_with_ids.join(
        count_encounters(sessions_with_ids, radius_km, level_height_m), "id"
    ).select(
        "icao24",
        F.timestamp_seconds("start").alias("session_start"),
        F.col("met").alias("neighbour_count"),
        F.col("ahead").alias("ahead_count"),
        F.col("level").alias("same_level_count"),
    )


def find_episodes(sessions: DataFrame, radius_km: float = STACK_RADIUS_KM) -> DataFrame:
    """Return one row per connected component of sessions that share a stack. An isolated session is its own episode."""
    sessions_with_ids = _assign_session_ids(sessions)
    return (
        with_components(
            sessions_with_ids, "id", link_encounters(sessions_with_ids, radius_km)
        )
        .groupBy("component")
        .agg(
            F.timestamp_seconds(F.min("start")).alias("episode_start"),
            F.min_by("icao24", F.struct("start", "icao24")).alias("first_icao24"),
            F.timestamp_seconds(F.max("end")).alias("episode_end"),
            F.count("*").alias("session_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.sum("duration_minutes").alias("total_hold_minutes"),
        )
        .drop("component")
    )
