"""Detect anomalous tracks by scoring their deviation from the baseline for their kind."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glidepath.analytics.tracks import (
    MAX_PLAUSIBLE_SPEED,
    TRACK_KEY,
    km_between,
    position_struct,
    classify_track,
    build_track_points,
    with_legs,
)
from glidepath.functions.geo import turn_degrees
from glidepath.functions.numbers import clamp, nan_to_null, round_half_away, sum_or_zero
from glidepath.operators.sequences import first_non_null, last_non_null
from glidepath.settings import DEFAULTS, Settings
from glidepath.storage.scratch import checkpoint

# Minimum score to flag a track: one metric four spreads above its median, or several smaller deviations.
ANOMALY_SCORE_THRESHOLD = 2.0

_TERMINAL_AREA_KM = 25
_MAX_VERTICAL_SPEED = 50
_STEADY_VERTICAL_SPEED = 1


@dataclass(frozen=True)
class AnomalyMetric:
    """The suspected cause of a high metric value, and the noise floor used as the metric's minimum spread."""

    suspicion: str
    noise: float


ANOMALY_METRICS = {
    "top_speed_ms": AnomalyMetric("position_jump", 100),
    "top_vertical_speed_ms": AnomalyMetric("altitude_spike", 15),
    "callsign_changes": AnomalyMetric("shared_address", 1),
    "ground_flag_changes": AnomalyMetric("flickering_ground_flag", 1),
    "terminal_rebound_m": AnomalyMetric("go_around", 75),
    "outer_rebound_m": AnomalyMetric("diversion", 300),
    "detour_km": AnomalyMetric("long_detour", 30),
    "turning_deg": AnomalyMetric("prolonged_circling", 180),
}


def compute_track_metrics(
    staged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per track with its `ANOMALY_METRICS`.

    Rebound is the smaller of total climb and total descent, computed inside and outside the terminal area.
    Detour is the distance flown minus the straight-line distance. Implausible legs count towards the top speeds
    but are excluded from these sums. A flight that lands and departs again within one track has kind 'turnaround'.
    """
    leg_km, climb = F.col("leg_km"), F.col("climb_m")
    leg_metrics = {
        "speed": leg_km * 1000 / F.col("leg_seconds"),
        "vertical_speed": clamp(F.abs(climb) / F.col("leg_seconds"), 0, 1e6),
        "turn": nan_to_null(
            F.abs(turn_degrees(F.col("previous.true_track"), F.col("true_track")))
        ),
        "has_new_callsign": F.upper("callsign_clean")
        != F.upper("previous.callsign_clean"),
        "has_new_flag": F.col("on_ground") != F.col("previous.on_ground"),
    }
    legs_df = with_legs(
        staged_df, ["true_track", "callsign_clean", "on_ground"], settings
    ).withColumns(leg_metrics)
    input_columns = (
        "latitude",
        "longitude",
        "distance_km",
        "on_ground",
        "callsign_clean",
        "leg_km",
        "climb_m",
    )
    is_plausible = F.col("speed") <= MAX_PLAUSIBLE_SPEED
    is_manoeuvre = is_plausible & F.col("vertical_speed").between(
        _STEADY_VERTICAL_SPEED, _MAX_VERTICAL_SPEED
    )
    is_terminal = F.col("distance_km") <= _TERMINAL_AREA_KM

    def compute_rebound(in_area: Column) -> Column:
        return F.least(
            *(
                sum_or_zero(F.when(in_area & is_manoeuvre & (delta > 0), delta))
                for delta in (climb, -climb)
            )
        )

    kind = classify_track(
        first_non_null("on_ground", "point_index"),
        last_non_null("on_ground", "point_index"),
    )
    is_turnaround = (kind == "airborne") & (F.count_if("on_ground") > 1)
    straight_km = km_between(
        F.min_by(position_struct(), "point_index"),
        F.max_by(position_struct(), "point_index"),
    )
    return (
        build_track_points(legs_df, [*input_columns, *leg_metrics], settings)
        .groupBy(*TRACK_KEY)
        .agg(
            F.max("polled_at_ts").alias("track_end"),
            first_non_null("callsign_clean", "point_index").alias("callsign"),
            F.when(is_turnaround, "turnaround").otherwise(kind).alias("kind"),
            F.count("*").alias("point_count"),
            F.max("speed").alias("top_speed_ms"),
            F.max("vertical_speed").alias("top_vertical_speed_ms"),
            F.count_if("has_new_callsign").alias("callsign_changes"),
            F.count_if("has_new_flag").alias("ground_flag_changes"),
            compute_rebound(is_terminal).alias("terminal_rebound_m"),
            compute_rebound(~is_terminal).alias("outer_rebound_m"),
            F.greatest(
                F.sum(F.when(is_plausible, leg_km)) - straight_km, F.lit(0.0)
            ).alias("detour_km"),
            sum_or_zero(
                F.when(is_plausible & ~F.col("on_ground"), F.col("turn"))
            ).alias("turning_deg"),
        )
    )


def score_tracks(metrics_df: DataFrame) -> DataFrame:
    """Add `anomaly_score`, `is_unusual` and, for flagged tracks, the `suspicion` of the highest-scoring metric.

    Baselines are computed per kind: each metric's median and its spread from the median to the 90th percentile.
    A metric's score is the log2 of its deviation above the median in units of that spread, floored at zero. The
    log-scaled scores are combined with the L2 norm, so one extreme value cannot dominate the others.
    """
    tracks_df = checkpoint(metrics_df)
    baselines_df = tracks_df.groupBy("kind").agg(
        F.struct(
            *(
                F.percentile_approx(name, [0.5, 0.9]).alias(name)
                for name in ANOMALY_METRICS
            )
        ).alias("norm")
    )

    def score_metric(name: str) -> Column:
        median = F.col("norm")[name][0]
        p90 = F.col("norm")[name][1]
        scaled_deviation = (F.col(name) - median) / F.greatest(
            p90 - median, F.lit(ANOMALY_METRICS[name].noise)
        )
        log_score = F.log2(F.greatest(scaled_deviation, F.lit(1.0)))
        return F.struct(
            log_score.alias("doublings"),
            F.lit(ANOMALY_METRICS[name].suspicion).alias("suspicion"),
        )

    sum_of_squares = F.aggregate(
        "excesses", F.lit(0.0), lambda acc, x: acc + x["doublings"] ** 2
    )
    is_unusual = F.col("anomaly_score") >= ANOMALY_SCORE_THRESHOLD
    return (
        # Safe to broadcast: there is one baseline row per kind, and at most six kinds.
        tracks_df.join(F.broadcast(baselines_df), "kind")
        .withColumn("excesses", F.array(*map(score_metric, ANOMALY_METRICS)))
        .withColumn("anomaly_score", round_half_away(F.sqrt(sum_of_squares), 3))
        .withColumns(
            {
                "is_unusual": is_unusual,
                "suspicion": F.when(is_unusual, F.array_max("excesses")["suspicion"]),
            }
        )
        .select(*tracks_df.columns, "anomaly_score", "is_unusual", "suspicion")
    )
